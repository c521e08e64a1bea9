-- The five busiest months by sunglasses units.
WITH best AS (
    SELECT strftime(b.buy_date, '%Y-%m') AS year_month, sum(b.quantity)::BIGINT AS total_sold
    FROM buys_details b JOIN product p ON b.product_id = p.product_id
    WHERE lower(p.category) LIKE '%sunglasses%'
    GROUP BY 1 ORDER BY total_sold DESC NULLS LAST, year_month LIMIT 5
)
SELECT * FROM best
UNION ALL SELECT 'No data', 0 WHERE NOT EXISTS (SELECT 1 FROM best)
ORDER BY total_sold DESC NULLS LAST, year_month
