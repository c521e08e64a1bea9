-- Row count of every raw table as stored.
SELECT 'person' AS table_name, count(*) AS row_count FROM person
UNION ALL SELECT 'person_contact', count(*) FROM person_contact
UNION ALL SELECT 'shop_customer', count(*) FROM shop_customer
UNION ALL SELECT 'employee', count(*) FROM employee
UNION ALL SELECT 'optometrist', count(*) FROM optometrist
UNION ALL SELECT 'shop_supplier', count(*) FROM shop_supplier
UNION ALL SELECT 'product', count(*) FROM product
UNION ALL SELECT 'warranty', count(*) FROM warranty
UNION ALL SELECT 'prescription', count(*) FROM prescription
UNION ALL SELECT 'buys_details', count(*) FROM buys_details
UNION ALL SELECT 'sells_details', count(*) FROM sells_details
UNION ALL SELECT 'supplies_details', count(*) FROM supplies_details
