-- Reference values naming no parent row, per declared reference.
SELECT 'person_contact.person_id->person.person_id' AS reference, CAST(person_id AS VARCHAR) AS orphan_value, count(*) AS child_rows
FROM person_contact WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM person WHERE person_id IS NOT NULL) GROUP BY person_id
UNION ALL
SELECT 'shop_customer.cust_person_id->person.person_id' AS reference, CAST(cust_person_id AS VARCHAR) AS orphan_value, count(*) AS child_rows
FROM shop_customer WHERE cust_person_id IS NOT NULL AND cust_person_id NOT IN (SELECT person_id FROM person WHERE person_id IS NOT NULL) GROUP BY cust_person_id
UNION ALL
SELECT 'employee.emp_person_id->person.person_id' AS reference, CAST(emp_person_id AS VARCHAR) AS orphan_value, count(*) AS child_rows
FROM employee WHERE emp_person_id IS NOT NULL AND emp_person_id NOT IN (SELECT person_id FROM person WHERE person_id IS NOT NULL) GROUP BY emp_person_id
UNION ALL
SELECT 'employee.supervisor_emp_person_id->employee.emp_person_id' AS reference, CAST(supervisor_emp_person_id AS VARCHAR) AS orphan_value, count(*) AS child_rows
FROM employee WHERE supervisor_emp_person_id IS NOT NULL AND supervisor_emp_person_id NOT IN (SELECT emp_person_id FROM employee WHERE emp_person_id IS NOT NULL) GROUP BY supervisor_emp_person_id
UNION ALL
SELECT 'optometrist.opti_emp_person_id->employee.emp_person_id' AS reference, CAST(opti_emp_person_id AS VARCHAR) AS orphan_value, count(*) AS child_rows
FROM optometrist WHERE opti_emp_person_id IS NOT NULL AND opti_emp_person_id NOT IN (SELECT emp_person_id FROM employee WHERE emp_person_id IS NOT NULL) GROUP BY opti_emp_person_id
UNION ALL
SELECT 'sells_details.emp_person_id->employee.emp_person_id' AS reference, CAST(emp_person_id AS VARCHAR) AS orphan_value, count(*) AS child_rows
FROM sells_details WHERE emp_person_id IS NOT NULL AND emp_person_id NOT IN (SELECT emp_person_id FROM employee WHERE emp_person_id IS NOT NULL) GROUP BY emp_person_id
UNION ALL
SELECT 'buys_details.cust_person_id->shop_customer.cust_person_id' AS reference, CAST(cust_person_id AS VARCHAR) AS orphan_value, count(*) AS child_rows
FROM buys_details WHERE cust_person_id IS NOT NULL AND cust_person_id NOT IN (SELECT cust_person_id FROM shop_customer WHERE cust_person_id IS NOT NULL) GROUP BY cust_person_id
UNION ALL
SELECT 'prescription.cust_person_id->shop_customer.cust_person_id' AS reference, CAST(cust_person_id AS VARCHAR) AS orphan_value, count(*) AS child_rows
FROM prescription WHERE cust_person_id IS NOT NULL AND cust_person_id NOT IN (SELECT cust_person_id FROM shop_customer WHERE cust_person_id IS NOT NULL) GROUP BY cust_person_id
UNION ALL
SELECT 'prescription.opti_emp_person_id->optometrist.opti_emp_person_id' AS reference, CAST(opti_emp_person_id AS VARCHAR) AS orphan_value, count(*) AS child_rows
FROM prescription WHERE opti_emp_person_id IS NOT NULL AND opti_emp_person_id NOT IN (SELECT opti_emp_person_id FROM optometrist WHERE opti_emp_person_id IS NOT NULL) GROUP BY opti_emp_person_id
UNION ALL
SELECT 'buys_details.product_id->product.product_id' AS reference, CAST(product_id AS VARCHAR) AS orphan_value, count(*) AS child_rows
FROM buys_details WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'sells_details.product_id->product.product_id' AS reference, CAST(product_id AS VARCHAR) AS orphan_value, count(*) AS child_rows
FROM sells_details WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'supplies_details.product_id->product.product_id' AS reference, CAST(product_id AS VARCHAR) AS orphan_value, count(*) AS child_rows
FROM supplies_details WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'supplies_details.supplier_id->shop_supplier.supplier_id' AS reference, CAST(supplier_id AS VARCHAR) AS orphan_value, count(*) AS child_rows
FROM supplies_details WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM shop_supplier WHERE supplier_id IS NOT NULL) GROUP BY supplier_id
UNION ALL
SELECT 'buys_details.warr_no->warranty.warr_no' AS reference, CAST(warr_no AS VARCHAR) AS orphan_value, count(*) AS child_rows
FROM buys_details WHERE warr_no IS NOT NULL AND warr_no NOT IN (SELECT warr_no FROM warranty WHERE warr_no IS NOT NULL) GROUP BY warr_no
