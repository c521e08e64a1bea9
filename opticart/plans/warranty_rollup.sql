-- Warranted lines and mean warranty months by purchase quarter and status, with rollup subtotals.
WITH lines AS (
    SELECT year(b.buy_date) || ' Q' || quarter(b.buy_date) AS year_quarter, w.status,
           CAST(nullif(regexp_extract(w.period, '[0-9]+'), '') AS BIGINT) AS months
    FROM buys_details b JOIN warranty w ON b.warr_no = w.warr_no
), rolled AS (
    SELECT year_quarter, status, count(*) AS warranty_count,
           CASE WHEN count(months) > 0 THEN
             ((sum(months) * 200 + count(months)) // (2 * count(months)))::DECIMAL(38,0) / 100 END AS avg_months,
           grouping(year_quarter, status) AS gid
    FROM lines GROUP BY ROLLUP (year_quarter, status) HAVING count(*) > 0
)
SELECT year_quarter, status, warranty_count, avg_warranty_months FROM (
    SELECT year_quarter, status, warranty_count, avg_months::DECIMAL(10,2) AS avg_warranty_months, gid FROM rolled
    UNION ALL SELECT 'No data', 'No data', 0, 0, 0 WHERE NOT EXISTS (SELECT 1 FROM rolled)
) ORDER BY year_quarter NULLS FIRST, status NULLS LAST, gid
