-- Conformed payment method usage per year with its share of the year's lines.
WITH lines AS (
    SELECT year(buy_date)::INT AS buy_year,
           coalesce(nullif(lower(trim(regexp_replace(payment_method, '\s+', ' ', 'g'))), ''), 'unknown') AS method,
           cust_person_id
    FROM buys_details
), usage AS (
    SELECT buy_year, method, count(*) AS lines, count(DISTINCT cust_person_id) AS distinct_customers
    FROM lines GROUP BY 1, 2
)
SELECT buy_year, method, lines, distinct_customers,
       lines::DOUBLE / sum(lines) OVER (PARTITION BY buy_year) AS share
FROM usage ORDER BY buy_year, method
