-- Top five suppliers by credited revenue and their share of the credited total.
WITH pairs AS (
    SELECT DISTINCT supplier_id, product_id FROM supplies_details
    WHERE supplier_id IN (SELECT supplier_id FROM shop_supplier)
), credits AS (
    SELECT pr.supplier_id, sum(b.quantity * p.price)::DECIMAL(38,2) AS supplier_revenue
    FROM pairs pr JOIN buys_details b ON b.product_id = pr.product_id
    JOIN product p ON p.product_id = b.product_id
    GROUP BY pr.supplier_id
), total AS (SELECT sum(supplier_revenue) AS t FROM credits),
best AS (
    SELECT c.supplier_id, s.name, c.supplier_revenue,
           CASE WHEN (SELECT t FROM total) <> 0 THEN
             ((c.supplier_revenue * 100)::HUGEINT * 20000 + ((SELECT t FROM total) * 100)::HUGEINT)
               // (((SELECT t FROM total) * 100)::HUGEINT * 2) END AS pct_x100
    FROM credits c JOIN shop_supplier s ON s.supplier_id = c.supplier_id
    ORDER BY c.supplier_revenue DESC NULLS LAST, c.supplier_id LIMIT 5
)
SELECT supplier_id, name, supplier_revenue, (pct_x100::DECIMAL(38,0) / 100)::DECIMAL(38,2) AS pct_of_total FROM best
UNION ALL SELECT 0, 'No data', 0, 0 WHERE NOT EXISTS (SELECT 1 FROM best)
ORDER BY supplier_revenue DESC NULLS LAST, supplier_id
