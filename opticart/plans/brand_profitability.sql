-- Revenue, cost, profit and margin per brand above a 0.20 margin, per purchase line.
WITH mean_cost AS (
    SELECT product_id, sum(unit_cost)::DOUBLE / count(unit_cost) AS mean_cost
    FROM supplies_details WHERE unit_cost IS NOT NULL GROUP BY product_id
), lines AS (
    SELECT p.brand, b.quantity * p.price AS revenue, b.quantity * coalesce(m.mean_cost, 0) AS cost
    FROM buys_details b JOIN product p ON b.product_id = p.product_id
    LEFT JOIN mean_cost m ON m.product_id = p.product_id
), brands AS (
    SELECT brand, sum(revenue)::DECIMAL(38,2) AS total_revenue, sum(cost)::DOUBLE AS total_cost
    FROM lines GROUP BY brand
), kept AS (
    SELECT brand, total_revenue, total_cost, total_revenue::DOUBLE - total_cost AS total_profit,
           CASE WHEN total_revenue <> 0 THEN (total_revenue::DOUBLE - total_cost) / total_revenue::DOUBLE END AS profit_margin
    FROM brands
)
SELECT * FROM kept WHERE profit_margin > 0.20
UNION ALL
SELECT 'No data', 0, 0, 0, 0 WHERE NOT EXISTS (SELECT 1 FROM kept WHERE profit_margin > 0.20)
ORDER BY profit_margin DESC NULLS LAST, brand NULLS LAST
