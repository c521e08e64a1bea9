-- Rows read, loaded and quarantined per raw table under the declared keys, lengths, ranges and references.
WITH person_d AS (SELECT person_id, f_name, l_name, dob, gender, street, city, state, zip, count(*) AS copies FROM (SELECT person_id, nullif(f_name, '') AS f_name, nullif(l_name, '') AS l_name, dob, nullif(gender, '') AS gender, nullif(street, '') AS street, nullif(city, '') AS city, nullif(state, '') AS state, nullif(zip, '') AS zip FROM person) GROUP BY ALL),
person_s AS (SELECT person_id, count(*) AS versions FROM person_d WHERE person_id IS NOT NULL GROUP BY person_id),
person_q AS (SELECT d.*, CASE WHEN d.person_id IS NULL THEN 'null_key' WHEN length(d.f_name) > 100 OR length(d.l_name) > 100 OR length(d.gender) > 10 OR length(d.street) > 255 OR length(d.city) > 100 OR length(d.state) > 100 OR length(d.zip) > 20 THEN 'type' WHEN NOT coalesce(s.versions = 1, true) THEN 'duplicate_key'
                 WHEN false THEN 'orphan' END AS problem FROM person_d d LEFT JOIN person_s s ON d.person_id = s.person_id),
person_ok AS (SELECT * FROM person_q WHERE problem IS NULL),
person_contact_d AS (SELECT person_id, phone, email, count(*) AS copies FROM (SELECT person_id, nullif(phone, '') AS phone, nullif(email, '') AS email FROM person_contact) GROUP BY ALL),
person_contact_s AS (SELECT person_id, phone, count(*) AS versions FROM person_contact_d WHERE person_id IS NOT NULL AND phone IS NOT NULL GROUP BY person_id, phone),
person_contact_q AS (SELECT d.*, CASE WHEN d.person_id IS NULL OR d.phone IS NULL THEN 'null_key' WHEN length(d.phone) > 20 OR length(d.email) > 255 THEN 'type' WHEN NOT coalesce(s.versions = 1, true) THEN 'duplicate_key'
                 WHEN (d.person_id IS NOT NULL AND d.person_id NOT IN (SELECT person_id FROM person_ok)) THEN 'orphan' END AS problem FROM person_contact_d d LEFT JOIN person_contact_s s ON d.person_id = s.person_id AND d.phone = s.phone),
person_contact_ok AS (SELECT * FROM person_contact_q WHERE problem IS NULL),
shop_customer_d AS (SELECT cust_person_id, cust_id, count(*) AS copies FROM (SELECT cust_person_id, nullif(cust_id, '') AS cust_id FROM shop_customer) GROUP BY ALL),
shop_customer_s AS (SELECT cust_person_id, count(*) AS versions FROM shop_customer_d WHERE cust_person_id IS NOT NULL GROUP BY cust_person_id),
shop_customer_q AS (SELECT d.*, CASE WHEN d.cust_person_id IS NULL THEN 'null_key' WHEN length(d.cust_id) > 50 THEN 'type' WHEN NOT coalesce(s.versions = 1, true) THEN 'duplicate_key'
                 WHEN (d.cust_person_id IS NOT NULL AND d.cust_person_id NOT IN (SELECT person_id FROM person_ok)) THEN 'orphan' END AS problem FROM shop_customer_d d LEFT JOIN shop_customer_s s ON d.cust_person_id = s.cust_person_id),
shop_customer_ok AS (SELECT * FROM shop_customer_q WHERE problem IS NULL),
employee_d AS (SELECT emp_person_id, emp_id, position, salary, hire_date, sales_target, supervisor_emp_person_id, count(*) AS copies FROM (SELECT emp_person_id, nullif(emp_id, '') AS emp_id, nullif(position, '') AS position, salary, hire_date, sales_target, supervisor_emp_person_id FROM employee) GROUP BY ALL),
employee_s AS (SELECT emp_person_id, count(*) AS versions FROM employee_d WHERE emp_person_id IS NOT NULL GROUP BY emp_person_id),
employee_p0 AS (SELECT d.*, CASE WHEN d.emp_person_id IS NULL THEN 'null_key' WHEN length(d.emp_id) > 50 OR length(d.position) > 100 OR abs(d.salary) >= 100000000 OR abs(d.sales_target) >= 100000000 THEN 'type' WHEN NOT coalesce(s.versions = 1, true) THEN 'duplicate_key'
                 WHEN (d.emp_person_id IS NOT NULL AND d.emp_person_id NOT IN (SELECT person_id FROM person_ok)) THEN 'orphan' END AS problem FROM employee_d d LEFT JOIN employee_s s ON d.emp_person_id = s.emp_person_id),
employee_p AS (SELECT d.*, CASE WHEN problem IS NULL AND supervisor_emp_person_id IS NOT NULL
                 AND supervisor_emp_person_id NOT IN (SELECT emp_person_id FROM employee_p0 WHERE problem IS NULL) THEN 'orphan' ELSE problem END AS problem2
                 FROM employee_p0 d),
employee_q AS (SELECT * EXCLUDE (problem) RENAME (problem2 AS problem) FROM employee_p),
employee_ok AS (SELECT * FROM employee_q WHERE problem IS NULL),
optometrist_d AS (SELECT opti_emp_person_id, opt_emp_id, opt_id, lisence_no, count(*) AS copies FROM (SELECT opti_emp_person_id, nullif(opt_emp_id, '') AS opt_emp_id, nullif(opt_id, '') AS opt_id, nullif(lisence_no, '') AS lisence_no FROM optometrist) GROUP BY ALL),
optometrist_s AS (SELECT opti_emp_person_id, count(*) AS versions FROM optometrist_d WHERE opti_emp_person_id IS NOT NULL GROUP BY opti_emp_person_id),
optometrist_q AS (SELECT d.*, CASE WHEN d.opti_emp_person_id IS NULL THEN 'null_key' WHEN length(d.opt_emp_id) > 50 OR length(d.opt_id) > 50 OR length(d.lisence_no) > 100 THEN 'type' WHEN NOT coalesce(s.versions = 1, true) THEN 'duplicate_key'
                 WHEN (d.opti_emp_person_id IS NOT NULL AND d.opti_emp_person_id NOT IN (SELECT emp_person_id FROM employee_ok)) THEN 'orphan' END AS problem FROM optometrist_d d LEFT JOIN optometrist_s s ON d.opti_emp_person_id = s.opti_emp_person_id),
optometrist_ok AS (SELECT * FROM optometrist_q WHERE problem IS NULL),
shop_supplier_d AS (SELECT supplier_id, name, email, phone, count(*) AS copies FROM (SELECT supplier_id, nullif(name, '') AS name, nullif(email, '') AS email, nullif(phone, '') AS phone FROM shop_supplier) GROUP BY ALL),
shop_supplier_s AS (SELECT supplier_id, count(*) AS versions FROM shop_supplier_d WHERE supplier_id IS NOT NULL GROUP BY supplier_id),
shop_supplier_q AS (SELECT d.*, CASE WHEN d.supplier_id IS NULL THEN 'null_key' WHEN length(d.name) > 255 OR length(d.email) > 255 OR length(d.phone) > 20 THEN 'type' WHEN NOT coalesce(s.versions = 1, true) THEN 'duplicate_key'
                 WHEN false THEN 'orphan' END AS problem FROM shop_supplier_d d LEFT JOIN shop_supplier_s s ON d.supplier_id = s.supplier_id),
shop_supplier_ok AS (SELECT * FROM shop_supplier_q WHERE problem IS NULL),
product_d AS (SELECT product_id, model, brand, size_mm, price, category, color, material, lenstype, count(*) AS copies FROM (SELECT product_id, nullif(model, '') AS model, nullif(brand, '') AS brand, nullif(size_mm, '') AS size_mm, price, nullif(category, '') AS category, nullif(color, '') AS color, nullif(material, '') AS material, nullif(lenstype, '') AS lenstype FROM product) GROUP BY ALL),
product_s AS (SELECT product_id, count(*) AS versions FROM product_d WHERE product_id IS NOT NULL GROUP BY product_id),
product_q AS (SELECT d.*, CASE WHEN d.product_id IS NULL THEN 'null_key' WHEN length(d.model) > 100 OR length(d.brand) > 100 OR length(d.size_mm) > 50 OR abs(d.price) >= 100000000 OR length(d.category) > 100 OR length(d.color) > 50 OR length(d.material) > 100 OR length(d.lenstype) > 100 THEN 'type' WHEN NOT coalesce(s.versions = 1, true) THEN 'duplicate_key'
                 WHEN false THEN 'orphan' END AS problem FROM product_d d LEFT JOIN product_s s ON d.product_id = s.product_id),
product_ok AS (SELECT * FROM product_q WHERE problem IS NULL),
warranty_d AS (SELECT warr_no, period, status, coverage_details, refund_amt, count(*) AS copies FROM (SELECT nullif(warr_no, '') AS warr_no, nullif(period, '') AS period, nullif(status, '') AS status, nullif(coverage_details, '') AS coverage_details, refund_amt FROM warranty) GROUP BY ALL),
warranty_s AS (SELECT warr_no, count(*) AS versions FROM warranty_d WHERE warr_no IS NOT NULL GROUP BY warr_no),
warranty_q AS (SELECT d.*, CASE WHEN d.warr_no IS NULL THEN 'null_key' WHEN length(d.warr_no) > 100 OR length(d.period) > 100 OR length(d.status) > 50 OR abs(d.refund_amt) >= 100000000 THEN 'type' WHEN NOT coalesce(s.versions = 1, true) THEN 'duplicate_key'
                 WHEN false THEN 'orphan' END AS problem FROM warranty_d d LEFT JOIN warranty_s s ON d.warr_no = s.warr_no),
warranty_ok AS (SELECT * FROM warranty_q WHERE problem IS NULL),
prescription_d AS (SELECT prescription_id, opti_emp_person_id, cust_person_id, issue_date, lens_type, left_details, right_details, opt_emp_id, opt_id, count(*) AS copies FROM (SELECT prescription_id, opti_emp_person_id, cust_person_id, issue_date, nullif(lens_type, '') AS lens_type, nullif(left_details, '') AS left_details, nullif(right_details, '') AS right_details, nullif(opt_emp_id, '') AS opt_emp_id, nullif(opt_id, '') AS opt_id FROM prescription) GROUP BY ALL),
prescription_s AS (SELECT prescription_id, count(*) AS versions FROM prescription_d WHERE prescription_id IS NOT NULL GROUP BY prescription_id),
prescription_q AS (SELECT d.*, CASE WHEN d.prescription_id IS NULL THEN 'null_key' WHEN length(d.lens_type) > 100 OR length(d.left_details) > 100 OR length(d.right_details) > 100 OR length(d.opt_emp_id) > 50 OR length(d.opt_id) > 50 THEN 'type' WHEN NOT coalesce(s.versions = 1, true) THEN 'duplicate_key'
                 WHEN (d.opti_emp_person_id IS NOT NULL AND d.opti_emp_person_id NOT IN (SELECT opti_emp_person_id FROM optometrist_ok)) OR (d.cust_person_id IS NOT NULL AND d.cust_person_id NOT IN (SELECT cust_person_id FROM shop_customer_ok)) THEN 'orphan' END AS problem FROM prescription_d d LEFT JOIN prescription_s s ON d.prescription_id = s.prescription_id),
prescription_ok AS (SELECT * FROM prescription_q WHERE problem IS NULL),
buys_details_d AS (SELECT cust_person_id, product_id, buy_date, warr_no, payment_method, total_sale_value, quantity, recorded_at, count(*) AS copies FROM (SELECT cust_person_id, product_id, buy_date, nullif(warr_no, '') AS warr_no, nullif(payment_method, '') AS payment_method, total_sale_value, quantity, recorded_at FROM buys_details) GROUP BY ALL),
buys_details_s AS (SELECT cust_person_id, product_id, buy_date, count(*) AS versions, max(recorded_at) AS newest, count(*) FILTER (WHERE recorded_at = (SELECT max(x.recorded_at) FROM buys_details_d x WHERE x.cust_person_id = buys_details_d.cust_person_id AND x.product_id = buys_details_d.product_id AND x.buy_date = buys_details_d.buy_date)) AS ties FROM buys_details_d WHERE cust_person_id IS NOT NULL AND product_id IS NOT NULL AND buy_date IS NOT NULL GROUP BY cust_person_id, product_id, buy_date),
buys_details_q AS (SELECT d.*, CASE WHEN d.cust_person_id IS NULL OR d.product_id IS NULL OR d.buy_date IS NULL THEN 'null_key' WHEN length(d.warr_no) > 100 OR length(d.payment_method) > 50 OR abs(d.total_sale_value) >= 100000000 OR (d.quantity < -99999 OR d.quantity > 99999) THEN 'type' WHEN NOT coalesce((s.versions = 1 OR (d.recorded_at = s.newest AND s.ties = 1)), true) THEN 'duplicate_key'
                 WHEN (d.cust_person_id IS NOT NULL AND d.cust_person_id NOT IN (SELECT cust_person_id FROM shop_customer_ok)) OR (d.product_id IS NOT NULL AND d.product_id NOT IN (SELECT product_id FROM product_ok)) OR (d.warr_no IS NOT NULL AND d.warr_no NOT IN (SELECT warr_no FROM warranty_ok)) THEN 'orphan' END AS problem FROM buys_details_d d LEFT JOIN buys_details_s s ON d.cust_person_id = s.cust_person_id AND d.product_id = s.product_id AND d.buy_date = s.buy_date),
buys_details_ok AS (SELECT * FROM buys_details_q WHERE problem IS NULL),
sells_details_d AS (SELECT emp_person_id, product_id, date_sold, quantity, recorded_at, count(*) AS copies FROM (SELECT emp_person_id, product_id, date_sold, quantity, recorded_at FROM sells_details) GROUP BY ALL),
sells_details_s AS (SELECT emp_person_id, product_id, date_sold, count(*) AS versions, max(recorded_at) AS newest, count(*) FILTER (WHERE recorded_at = (SELECT max(x.recorded_at) FROM sells_details_d x WHERE x.emp_person_id = sells_details_d.emp_person_id AND x.product_id = sells_details_d.product_id AND x.date_sold = sells_details_d.date_sold)) AS ties FROM sells_details_d WHERE emp_person_id IS NOT NULL AND product_id IS NOT NULL AND date_sold IS NOT NULL GROUP BY emp_person_id, product_id, date_sold),
sells_details_q AS (SELECT d.*, CASE WHEN d.emp_person_id IS NULL OR d.product_id IS NULL OR d.date_sold IS NULL THEN 'null_key' WHEN (d.quantity < -99999 OR d.quantity > 99999) THEN 'type' WHEN NOT coalesce((s.versions = 1 OR (d.recorded_at = s.newest AND s.ties = 1)), true) THEN 'duplicate_key'
                 WHEN (d.emp_person_id IS NOT NULL AND d.emp_person_id NOT IN (SELECT emp_person_id FROM employee_ok)) OR (d.product_id IS NOT NULL AND d.product_id NOT IN (SELECT product_id FROM product_ok)) THEN 'orphan' END AS problem FROM sells_details_d d LEFT JOIN sells_details_s s ON d.emp_person_id = s.emp_person_id AND d.product_id = s.product_id AND d.date_sold = s.date_sold),
sells_details_ok AS (SELECT * FROM sells_details_q WHERE problem IS NULL),
supplies_details_d AS (SELECT supplier_id, product_id, supply_date, quantity, unit_cost, recorded_at, count(*) AS copies FROM (SELECT supplier_id, product_id, supply_date, quantity, unit_cost, recorded_at FROM supplies_details) GROUP BY ALL),
supplies_details_s AS (SELECT supplier_id, product_id, supply_date, count(*) AS versions, max(recorded_at) AS newest, count(*) FILTER (WHERE recorded_at = (SELECT max(x.recorded_at) FROM supplies_details_d x WHERE x.supplier_id = supplies_details_d.supplier_id AND x.product_id = supplies_details_d.product_id AND x.supply_date = supplies_details_d.supply_date)) AS ties FROM supplies_details_d WHERE supplier_id IS NOT NULL AND product_id IS NOT NULL AND supply_date IS NOT NULL GROUP BY supplier_id, product_id, supply_date),
supplies_details_q AS (SELECT d.*, CASE WHEN d.supplier_id IS NULL OR d.product_id IS NULL OR d.supply_date IS NULL THEN 'null_key' WHEN (d.quantity < -99999 OR d.quantity > 99999) OR abs(d.unit_cost) >= 100000000 THEN 'type' WHEN NOT coalesce((s.versions = 1 OR (d.recorded_at = s.newest AND s.ties = 1)), true) THEN 'duplicate_key'
                 WHEN (d.product_id IS NOT NULL AND d.product_id NOT IN (SELECT product_id FROM product_ok)) OR (d.supplier_id IS NOT NULL AND d.supplier_id NOT IN (SELECT supplier_id FROM shop_supplier_ok)) THEN 'orphan' END AS problem FROM supplies_details_d d LEFT JOIN supplies_details_s s ON d.supplier_id = s.supplier_id AND d.product_id = s.product_id AND d.supply_date = s.supply_date),
supplies_details_ok AS (SELECT * FROM supplies_details_q WHERE problem IS NULL)
SELECT 'person' AS table_name, coalesce(sum(copies), 0)::BIGINT AS rows_read,
       count(*) FILTER (WHERE problem IS NULL) AS rows_loaded, count(*) FILTER (WHERE problem IS NOT NULL) AS rows_quarantined FROM person_q
UNION ALL
SELECT 'person_contact' AS table_name, coalesce(sum(copies), 0)::BIGINT AS rows_read,
       count(*) FILTER (WHERE problem IS NULL) AS rows_loaded, count(*) FILTER (WHERE problem IS NOT NULL) AS rows_quarantined FROM person_contact_q
UNION ALL
SELECT 'shop_customer' AS table_name, coalesce(sum(copies), 0)::BIGINT AS rows_read,
       count(*) FILTER (WHERE problem IS NULL) AS rows_loaded, count(*) FILTER (WHERE problem IS NOT NULL) AS rows_quarantined FROM shop_customer_q
UNION ALL
SELECT 'employee' AS table_name, coalesce(sum(copies), 0)::BIGINT AS rows_read,
       count(*) FILTER (WHERE problem IS NULL) AS rows_loaded, count(*) FILTER (WHERE problem IS NOT NULL) AS rows_quarantined FROM employee_q
UNION ALL
SELECT 'optometrist' AS table_name, coalesce(sum(copies), 0)::BIGINT AS rows_read,
       count(*) FILTER (WHERE problem IS NULL) AS rows_loaded, count(*) FILTER (WHERE problem IS NOT NULL) AS rows_quarantined FROM optometrist_q
UNION ALL
SELECT 'shop_supplier' AS table_name, coalesce(sum(copies), 0)::BIGINT AS rows_read,
       count(*) FILTER (WHERE problem IS NULL) AS rows_loaded, count(*) FILTER (WHERE problem IS NOT NULL) AS rows_quarantined FROM shop_supplier_q
UNION ALL
SELECT 'product' AS table_name, coalesce(sum(copies), 0)::BIGINT AS rows_read,
       count(*) FILTER (WHERE problem IS NULL) AS rows_loaded, count(*) FILTER (WHERE problem IS NOT NULL) AS rows_quarantined FROM product_q
UNION ALL
SELECT 'warranty' AS table_name, coalesce(sum(copies), 0)::BIGINT AS rows_read,
       count(*) FILTER (WHERE problem IS NULL) AS rows_loaded, count(*) FILTER (WHERE problem IS NOT NULL) AS rows_quarantined FROM warranty_q
UNION ALL
SELECT 'prescription' AS table_name, coalesce(sum(copies), 0)::BIGINT AS rows_read,
       count(*) FILTER (WHERE problem IS NULL) AS rows_loaded, count(*) FILTER (WHERE problem IS NOT NULL) AS rows_quarantined FROM prescription_q
UNION ALL
SELECT 'buys_details' AS table_name, coalesce(sum(copies), 0)::BIGINT AS rows_read,
       count(*) FILTER (WHERE problem IS NULL) AS rows_loaded, count(*) FILTER (WHERE problem IS NOT NULL) AS rows_quarantined FROM buys_details_q
UNION ALL
SELECT 'sells_details' AS table_name, coalesce(sum(copies), 0)::BIGINT AS rows_read,
       count(*) FILTER (WHERE problem IS NULL) AS rows_loaded, count(*) FILTER (WHERE problem IS NOT NULL) AS rows_quarantined FROM sells_details_q
UNION ALL
SELECT 'supplies_details' AS table_name, coalesce(sum(copies), 0)::BIGINT AS rows_read,
       count(*) FILTER (WHERE problem IS NULL) AS rows_loaded, count(*) FILTER (WHERE problem IS NOT NULL) AS rows_quarantined FROM supplies_details_q
