-- The most used payment method (exact text) and its distinct customers.
WITH best AS (
    SELECT payment_method, count(*) AS usage_count, count(DISTINCT cust_person_id) AS distinct_customers
    FROM buys_details GROUP BY payment_method
    ORDER BY usage_count DESC, payment_method NULLS LAST LIMIT 1
)
SELECT * FROM best
UNION ALL SELECT 'No data', 0, 0 WHERE NOT EXISTS (SELECT 1 FROM best)
ORDER BY usage_count DESC, payment_method NULLS LAST
