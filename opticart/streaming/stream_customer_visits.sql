-- Each customer's purchase days grouped into visits separated by more than 30 days.
WITH days AS (
    SELECT cust_person_id, buy_date, count(*) AS lines, sum(quantity) AS units FROM buys_details GROUP BY 1, 2
), marked AS (
    SELECT *, CASE WHEN date_diff('day', lag(buy_date) OVER (PARTITION BY cust_person_id ORDER BY buy_date), buy_date) <= 30
                   THEN 0 ELSE 1 END AS starts
    FROM days
), runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY cust_person_id ORDER BY buy_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM marked
)
SELECT cust_person_id, min(buy_date) AS visit_start, max(buy_date) AS visit_end, sum(lines)::BIGINT AS lines, sum(units)::BIGINT AS units
FROM runs GROUP BY cust_person_id, run
