-- Lines and distinct customers per conformed payment method.
SELECT coalesce(nullif(lower(trim(regexp_replace(payment_method, '\s+', ' ', 'g'))), ''), 'unknown') AS method,
       count(*) AS lines, count(DISTINCT cust_person_id) AS distinct_customers
FROM buys_details GROUP BY 1
