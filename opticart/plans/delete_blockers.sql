-- Purchase and sale rows that block deleting the persons born before 1901.
WITH gone AS (SELECT DISTINCT person_id FROM person WHERE dob < DATE '1901-01-01')
SELECT 'buys_details' AS table_name, cust_person_id AS person_id, product_id, buy_date AS business_date
FROM buys_details WHERE cust_person_id IN (SELECT cust_person_id FROM shop_customer WHERE cust_person_id IN (SELECT person_id FROM gone))
UNION ALL
SELECT 'sells_details', emp_person_id, product_id, date_sold
FROM sells_details WHERE emp_person_id IN (SELECT emp_person_id FROM employee WHERE emp_person_id IN (SELECT person_id FROM gone))
