-- Rows reached by deleting the persons born before 1901, through cascade and set-null rules.
WITH gone AS (SELECT DISTINCT person_id FROM person WHERE dob < DATE '1901-01-01'),
cust AS (SELECT DISTINCT cust_person_id AS id FROM shop_customer WHERE cust_person_id IN (SELECT person_id FROM gone)),
emp AS (SELECT DISTINCT emp_person_id AS id FROM employee WHERE emp_person_id IN (SELECT person_id FROM gone)),
opt AS (SELECT DISTINCT opti_emp_person_id AS id FROM optometrist WHERE opti_emp_person_id IN (SELECT id FROM emp))
SELECT DISTINCT 'person' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'delete' AS effect FROM person WHERE person_id IN (SELECT person_id FROM gone)
UNION SELECT DISTINCT 'person_contact', person_id || '|' || coalesce(phone, 'NULL'), 'delete' FROM person_contact WHERE person_id IN (SELECT person_id FROM gone)
UNION SELECT DISTINCT 'shop_customer', CAST(cust_person_id AS VARCHAR), 'delete' FROM shop_customer WHERE cust_person_id IN (SELECT id FROM cust)
UNION SELECT DISTINCT 'employee', CAST(emp_person_id AS VARCHAR), 'delete' FROM employee WHERE emp_person_id IN (SELECT id FROM emp)
UNION SELECT DISTINCT 'optometrist', CAST(opti_emp_person_id AS VARCHAR), 'delete' FROM optometrist WHERE opti_emp_person_id IN (SELECT id FROM opt)
UNION SELECT DISTINCT 'prescription', CAST(prescription_id AS VARCHAR), 'delete' FROM prescription WHERE cust_person_id IN (SELECT id FROM cust)
UNION SELECT DISTINCT 'employee', CAST(emp_person_id AS VARCHAR), 'set_null' FROM employee
      WHERE supervisor_emp_person_id IN (SELECT id FROM emp) AND emp_person_id NOT IN (SELECT id FROM emp)
UNION SELECT DISTINCT 'prescription', CAST(prescription_id AS VARCHAR), 'set_null' FROM prescription
      WHERE opti_emp_person_id IN (SELECT id FROM opt) AND (cust_person_id IS NULL OR cust_person_id NOT IN (SELECT id FROM cust))
