-- Delivered unit cost statistics per product and quarter.
SELECT product_id, year(supply_date)::INT AS supply_year, quarter(supply_date)::INT AS supply_quarter,
       count(*) AS deliveries, sum(quantity)::BIGINT AS units,
       sum(unit_cost)::DOUBLE / count(unit_cost) AS mean_unit_cost,
       CASE WHEN sum(CASE WHEN unit_cost IS NOT NULL THEN quantity END) <> 0 THEN
         sum(quantity * unit_cost)::DOUBLE / sum(CASE WHEN unit_cost IS NOT NULL THEN quantity END) END AS weighted_unit_cost,
       min(unit_cost) AS min_unit_cost, max(unit_cost) AS max_unit_cost
FROM supplies_details GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
