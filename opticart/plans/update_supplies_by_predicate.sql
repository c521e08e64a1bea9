-- The delivery table with quantity 1 on every delivery of product 100036.
SELECT supplier_id, product_id, supply_date, CASE WHEN product_id = 100036 THEN 1 ELSE quantity END AS quantity,
       unit_cost, recorded_at
FROM supplies_details
