-- Per table, rows deleted, references nulled and blocking rows when deleting the persons born before 1901.
WITH gone AS (SELECT DISTINCT person_id FROM person WHERE dob < DATE '1901-01-01'),
cust AS (SELECT DISTINCT cust_person_id AS id FROM shop_customer WHERE cust_person_id IN (SELECT person_id FROM gone)),
emp AS (SELECT DISTINCT emp_person_id AS id FROM employee WHERE emp_person_id IN (SELECT person_id FROM gone)),
opt AS (SELECT DISTINCT opti_emp_person_id AS id FROM optometrist WHERE opti_emp_person_id IN (SELECT id FROM emp)),
blockers AS (
    SELECT 'buys_details' AS table_name, count(*) AS n FROM buys_details WHERE cust_person_id IN (SELECT id FROM cust)
    UNION ALL SELECT 'sells_details', count(*) FROM sells_details WHERE emp_person_id IN (SELECT id FROM emp)
),
blocked AS (SELECT sum(n) > 0 AS b FROM blockers),
counts AS (
    SELECT 'person' AS table_name, (SELECT count(*) FROM person WHERE person_id IN (SELECT person_id FROM gone)) AS d, 0 AS nl
    UNION ALL SELECT 'person_contact', (SELECT count(*) FROM person_contact WHERE person_id IN (SELECT person_id FROM gone)), 0
    UNION ALL SELECT 'shop_customer', (SELECT count(*) FROM shop_customer WHERE cust_person_id IN (SELECT id FROM cust)), 0
    UNION ALL SELECT 'employee', (SELECT count(*) FROM employee WHERE emp_person_id IN (SELECT id FROM emp)),
        (SELECT count(*) FROM employee WHERE supervisor_emp_person_id IN (SELECT id FROM emp) AND emp_person_id NOT IN (SELECT id FROM emp))
    UNION ALL SELECT 'optometrist', (SELECT count(*) FROM optometrist WHERE opti_emp_person_id IN (SELECT id FROM opt)), 0
    UNION ALL SELECT 'prescription', (SELECT count(*) FROM prescription WHERE cust_person_id IN (SELECT id FROM cust)),
        (SELECT count(*) FROM prescription WHERE opti_emp_person_id IN (SELECT id FROM opt)
           AND (cust_person_id IS NULL OR cust_person_id NOT IN (SELECT id FROM cust)))
    UNION ALL SELECT 'buys_details', 0, 0
    UNION ALL SELECT 'sells_details', 0, 0
)
SELECT c.table_name,
       CASE WHEN (SELECT b FROM blocked) THEN 0 ELSE c.d END::BIGINT AS rows_deleted,
       CASE WHEN (SELECT b FROM blocked) THEN 0 ELSE c.nl END::BIGINT AS rows_nulled,
       CASE WHEN (SELECT b FROM blocked) THEN coalesce(bl.n, 0) ELSE 0 END::BIGINT AS blocking_rows
FROM counts c LEFT JOIN blockers bl ON bl.table_name = c.table_name
