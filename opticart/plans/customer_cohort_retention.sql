-- Buyers per first purchase quarter and quarters since, with rows for quarters in which nobody of the cohort bought.
WITH active AS (SELECT DISTINCT cust_person_id, year(buy_date) * 4 + quarter(buy_date) - 1 AS q FROM buys_details),
first AS (SELECT cust_person_id, min(q) AS f FROM active GROUP BY 1),
sizes AS (SELECT f, count(*) AS cohort_size FROM first GROUP BY 1),
grid AS (SELECT f, cohort_size, unnest(range((SELECT max(q) FROM active) - f + 1)) AS since FROM sizes),
counts AS (SELECT f, q - f AS since, count(*) AS customers FROM active JOIN first USING (cust_person_id) GROUP BY 1, 2)
SELECT (f // 4)::VARCHAR || '-Q' || (f % 4 + 1)::VARCHAR AS cohort, since::INT AS quarters_since, coalesce(customers, 0) AS customers, cohort_size,
       coalesce(customers, 0) / cohort_size AS retention
FROM grid LEFT JOIN counts USING (f, since)
