-- End date of every warranty plan and its status on 2026-01-15.
WITH starts AS (SELECT warr_no, min(buy_date) AS start FROM buys_details GROUP BY 1),
terms AS (
    SELECT w.warr_no, w.status, start, TRY_CAST(regexp_extract(period, '[0-9]+') AS INT)
        * CASE WHEN regexp_matches(period, '^[^0-9]*[0-9]+\s*[yY]') THEN 12 ELSE 1 END AS months
    FROM warranty w LEFT JOIN starts USING (warr_no)
), ends AS (SELECT warr_no, status, (start + to_months(months))::DATE AS end_date FROM terms)
SELECT warr_no, end_date, status AS old_status,
       CASE WHEN lower(trim(status)) = 'active' AND end_date < DATE '2026-01-15' THEN 'Expired' ELSE status END AS new_status FROM ends
