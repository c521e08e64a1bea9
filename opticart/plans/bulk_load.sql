-- New detail rows that load, one per key, and the party and product pairs they add.
WITH supplies_old AS (SELECT * FROM supplies_details WHERE recorded_at < TIMESTAMP '2025-07-01'),
supplies_new AS (SELECT * FROM supplies_details WHERE recorded_at >= TIMESTAMP '2025-07-01'),
supplies_keys AS (SELECT DISTINCT b.supplier_id, b.product_id, b.supply_date FROM supplies_new b
  WHERE b.supplier_id IN (SELECT supplier_id FROM shop_supplier) AND b.product_id IN (SELECT product_id FROM product)
  AND NOT EXISTS (SELECT 1 FROM supplies_old o WHERE o.supplier_id = b.supplier_id AND o.product_id = b.product_id AND o.supply_date = b.supply_date)),
sells_old AS (SELECT * FROM sells_details WHERE recorded_at < TIMESTAMP '2025-07-01'),
sells_new AS (SELECT * FROM sells_details WHERE recorded_at >= TIMESTAMP '2025-07-01'),
sells_keys AS (SELECT DISTINCT b.emp_person_id, b.product_id, b.date_sold FROM sells_new b
  WHERE b.emp_person_id IN (SELECT emp_person_id FROM employee) AND b.product_id IN (SELECT product_id FROM product)
  AND NOT EXISTS (SELECT 1 FROM sells_old o WHERE o.emp_person_id = b.emp_person_id AND o.product_id = b.product_id AND o.date_sold = b.date_sold)),
buys_old AS (SELECT * FROM buys_details WHERE recorded_at < TIMESTAMP '2025-07-01'),
buys_new AS (SELECT * FROM buys_details WHERE recorded_at >= TIMESTAMP '2025-07-01'),
buys_keys AS (SELECT DISTINCT b.cust_person_id, b.product_id, b.buy_date FROM buys_new b
  WHERE b.cust_person_id IN (SELECT cust_person_id FROM shop_customer) AND b.product_id IN (SELECT product_id FROM product)
  AND (nullif(b.warr_no, '') IS NULL OR b.warr_no IN (SELECT warr_no FROM warranty))
  AND NOT EXISTS (SELECT 1 FROM buys_old o WHERE o.cust_person_id = b.cust_person_id AND o.product_id = b.product_id AND o.buy_date = b.buy_date))
SELECT 'supplies_details' AS table_name, (SELECT count(*) FROM supplies_new) AS batch_rows, (SELECT count(*) FROM supplies_keys) AS loaded,
  (SELECT count(*) FROM supplies_new) - (SELECT count(*) FROM supplies_keys) AS rejected,
  (SELECT count(*) FROM (SELECT supplier_id, product_id FROM supplies_keys EXCEPT SELECT supplier_id, product_id FROM supplies_old)) AS new_pairs
UNION ALL
SELECT 'sells_details' AS table_name, (SELECT count(*) FROM sells_new) AS batch_rows, (SELECT count(*) FROM sells_keys) AS loaded,
  (SELECT count(*) FROM sells_new) - (SELECT count(*) FROM sells_keys) AS rejected,
  (SELECT count(*) FROM (SELECT emp_person_id, product_id FROM sells_keys EXCEPT SELECT emp_person_id, product_id FROM sells_old)) AS new_pairs
UNION ALL
SELECT 'buys_details' AS table_name, (SELECT count(*) FROM buys_new) AS batch_rows, (SELECT count(*) FROM buys_keys) AS loaded,
  (SELECT count(*) FROM buys_new) - (SELECT count(*) FROM buys_keys) AS rejected,
  (SELECT count(*) FROM (SELECT cust_person_id, product_id FROM buys_keys EXCEPT SELECT cust_person_id, product_id FROM buys_old)) AS new_pairs
