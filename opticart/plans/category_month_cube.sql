-- Sunglasses units by month and brand with all cube subtotals; first five rows, earliest month first.
WITH cube_rows AS (
    SELECT strftime(b.buy_date, '%Y-%m') AS year_month, p.brand, sum(b.quantity)::BIGINT AS total_sold,
           grouping(strftime(b.buy_date, '%Y-%m'), p.brand) AS gid, count(*) AS n
    FROM buys_details b JOIN product p ON b.product_id = p.product_id
    WHERE lower(p.category) LIKE '%sunglasses%'
    GROUP BY CUBE (strftime(b.buy_date, '%Y-%m'), p.brand)
    HAVING count(*) > 0
), firsts AS (
    SELECT * FROM cube_rows ORDER BY year_month NULLS LAST, brand NULLS LAST, gid LIMIT 5
)
SELECT year_month, brand, total_sold FROM (
    SELECT year_month, brand, total_sold, gid FROM firsts
    UNION ALL SELECT 'No data', 'No data', 0, 0 WHERE NOT EXISTS (SELECT 1 FROM firsts)
) ORDER BY year_month NULLS LAST, brand NULLS LAST, gid
