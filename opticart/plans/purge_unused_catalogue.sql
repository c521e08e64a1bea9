-- Every product, supplier and expired plan with what blocks its delete or loses its reference.
WITH pairs AS (
  SELECT DISTINCT 'sells' AS side, emp_person_id AS party, product_id FROM sells_details
  UNION ALL SELECT DISTINCT 'buys', cust_person_id, product_id FROM buys_details
  UNION ALL SELECT DISTINCT 'supplies', supplier_id, product_id FROM supplies_details),
judged AS (
  SELECT 'product' AS table_name, product_id::VARCHAR AS row_key,
    (SELECT count(*) FROM pairs p WHERE p.product_id = x.product_id) AS blocking_pairs, 0 AS lines_cleared FROM product x
  UNION ALL
  SELECT 'shop_supplier', supplier_id::VARCHAR, (SELECT count(*) FROM pairs p WHERE side = 'supplies' AND p.party = x.supplier_id), 0
  FROM shop_supplier x
  UNION ALL
  SELECT 'warranty', warr_no, 0, (SELECT count(*) FROM buys_details b WHERE b.warr_no = x.warr_no)
  FROM warranty x WHERE lower(trim(status)) = 'expired')
SELECT table_name, row_key, CASE WHEN blocking_pairs = 0 THEN 'deleted' ELSE 'blocked' END AS outcome, blocking_pairs, lines_cleared FROM judged
