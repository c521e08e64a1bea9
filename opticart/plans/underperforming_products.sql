-- Products selling below the mean per selling product in 2025-Q4 (the quarter before 2026-01-15).
WITH per_product AS (
    SELECT product_id, sum(quantity) AS total_qty FROM buys_details
    WHERE buy_date >= DATE '2025-10-01' AND buy_date < DATE '2026-01-01'
    GROUP BY product_id
), below AS (
    SELECT pp.product_id, p.model, pp.total_qty::BIGINT AS total_qty
    FROM per_product pp JOIN product p ON pp.product_id = p.product_id
    WHERE pp.total_qty < (SELECT avg(total_qty) FROM per_product)
    ORDER BY total_qty, product_id LIMIT 5
)
SELECT * FROM below
UNION ALL SELECT 0, 'No data', 0 WHERE NOT EXISTS (SELECT 1 FROM below)
ORDER BY total_qty, product_id
