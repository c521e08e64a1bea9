-- One row per unit bought and delivered; the k-th unit bought costs what the k-th unit delivered did.
WITH bought AS (
    SELECT product_id, strftime(buy_date, '%Y-%m') AS year_month, row_number() OVER (PARTITION BY product_id ORDER BY buy_date) AS k
    FROM (SELECT product_id, buy_date, unnest(range(quantity)) FROM buys_details WHERE quantity >= 1)
), delivered AS (
    SELECT product_id, unit_cost, row_number() OVER (PARTITION BY product_id ORDER BY supply_date, unit_cost) AS k
    FROM (SELECT product_id, supply_date, unit_cost, unnest(range(quantity)) FROM supplies_details WHERE quantity >= 1 AND unit_cost IS NOT NULL)
)
SELECT product_id, year_month, count(*) AS units, count(unit_cost) AS costed_units, coalesce(sum(unit_cost), 0)::DECIMAL(38,2) AS cost
FROM bought LEFT JOIN delivered USING (product_id, k) GROUP BY 1, 2
