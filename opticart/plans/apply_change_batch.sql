-- Rows affected by each step of the routine change batch, applied in order to the lines recorded before 2025-07-01.
WITH existing AS (SELECT * FROM buys_details WHERE recorded_at < TIMESTAMP '2025-07-01 00:00:00'),
batch AS (SELECT * FROM buys_details WHERE NOT (recorded_at < TIMESTAMP '2025-07-01 00:00:00')),
repeats AS (
    SELECT cust_person_id, product_id, buy_date FROM batch
    WHERE cust_person_id IS NOT NULL AND product_id IS NOT NULL AND buy_date IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
),
inserted AS (
    SELECT b.* FROM batch b
    WHERE b.cust_person_id IS NOT NULL AND b.product_id IS NOT NULL AND b.buy_date IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM existing e WHERE e.cust_person_id = b.cust_person_id AND e.product_id = b.product_id AND e.buy_date = b.buy_date)
      AND NOT EXISTS (SELECT 1 FROM repeats r WHERE r.cust_person_id = b.cust_person_id AND r.product_id = b.product_id AND r.buy_date = b.buy_date)
      AND b.cust_person_id IN (SELECT cust_person_id FROM shop_customer)
      AND b.product_id IN (SELECT product_id FROM product)
      AND (b.warr_no IS NULL OR b.warr_no IN (SELECT warr_no FROM warranty))
),
buys_after AS (SELECT * FROM existing UNION ALL SELECT * FROM inserted),
first_seller AS (SELECT min(emp_person_id) AS id FROM sells_details),
sells_after AS (SELECT * FROM sells_details WHERE NOT coalesce(emp_person_id = (SELECT id FROM first_seller), false)),
gone AS (SELECT DISTINCT person_id FROM person WHERE dob < DATE '1901-01-01'),
cust AS (SELECT DISTINCT cust_person_id AS id FROM shop_customer WHERE cust_person_id IN (SELECT person_id FROM gone)),
emp AS (SELECT DISTINCT emp_person_id AS id FROM employee WHERE emp_person_id IN (SELECT person_id FROM gone)),
blockers AS (
    SELECT (SELECT count(*) FROM buys_after WHERE cust_person_id IN (SELECT id FROM cust))
         + (SELECT count(*) FROM sells_after WHERE emp_person_id IN (SELECT id FROM emp)) AS n
)
SELECT 1 AS step, 'insert' AS action, 'buys_details' AS table_name, (SELECT count(*) FROM inserted) AS rows_affected, 'applied' AS status
UNION ALL SELECT 2, 'update', 'product', (SELECT count(*) FROM product WHERE product_id = 100015), 'applied'
UNION ALL SELECT 3, 'update', 'supplies_details', (SELECT count(*) FROM supplies_details WHERE product_id = 100036), 'applied'
UNION ALL SELECT 4, 'delete', 'sells_details', (SELECT count(*) FROM sells_details WHERE emp_person_id = (SELECT id FROM first_seller)), 'applied'
UNION ALL SELECT 5, 'delete_persons', 'person',
    CASE WHEN (SELECT n FROM blockers) > 0 THEN (SELECT n FROM blockers)
         ELSE (SELECT count(*) FROM person WHERE person_id IN (SELECT person_id FROM gone)) END,
    CASE WHEN (SELECT n FROM blockers) > 0 THEN 'blocked' ELSE 'applied' END
