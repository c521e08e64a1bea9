-- The sells, buys and supplies junction tables: distinct non-null key pairs of the detail tables.
SELECT DISTINCT 'sells' AS junction, emp_person_id AS party_id, product_id FROM sells_details
WHERE emp_person_id IS NOT NULL AND product_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'buys', cust_person_id, product_id FROM buys_details WHERE cust_person_id IS NOT NULL AND product_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'supplies', supplier_id, product_id FROM supplies_details WHERE supplier_id IS NOT NULL AND product_id IS NOT NULL
