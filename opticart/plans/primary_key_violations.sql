-- Declared key values with a null part or held by more than one row, per table.
SELECT 'person' AS table_name, coalesce(CAST(person_id AS VARCHAR), 'NULL') AS key_text, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
       CASE WHEN person_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM (SELECT person_id, f_name, l_name, dob, gender, street, city, state, zip, count(*) AS copies FROM person GROUP BY ALL)
GROUP BY person_id HAVING sum(copies) > 1 OR person_id IS NULL
UNION ALL
SELECT 'person_contact' AS table_name, coalesce(CAST(person_id AS VARCHAR), 'NULL') || '|' || coalesce(CAST(phone AS VARCHAR), 'NULL') AS key_text, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
       CASE WHEN person_id IS NULL OR phone IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM (SELECT person_id, phone, email, count(*) AS copies FROM person_contact GROUP BY ALL)
GROUP BY person_id, phone HAVING sum(copies) > 1 OR person_id IS NULL OR phone IS NULL
UNION ALL
SELECT 'shop_customer' AS table_name, coalesce(CAST(cust_person_id AS VARCHAR), 'NULL') AS key_text, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
       CASE WHEN cust_person_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM (SELECT cust_person_id, cust_id, count(*) AS copies FROM shop_customer GROUP BY ALL)
GROUP BY cust_person_id HAVING sum(copies) > 1 OR cust_person_id IS NULL
UNION ALL
SELECT 'employee' AS table_name, coalesce(CAST(emp_person_id AS VARCHAR), 'NULL') AS key_text, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
       CASE WHEN emp_person_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM (SELECT emp_person_id, emp_id, position, salary, hire_date, sales_target, supervisor_emp_person_id, count(*) AS copies FROM employee GROUP BY ALL)
GROUP BY emp_person_id HAVING sum(copies) > 1 OR emp_person_id IS NULL
UNION ALL
SELECT 'optometrist' AS table_name, coalesce(CAST(opti_emp_person_id AS VARCHAR), 'NULL') AS key_text, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
       CASE WHEN opti_emp_person_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM (SELECT opti_emp_person_id, opt_emp_id, opt_id, lisence_no, count(*) AS copies FROM optometrist GROUP BY ALL)
GROUP BY opti_emp_person_id HAVING sum(copies) > 1 OR opti_emp_person_id IS NULL
UNION ALL
SELECT 'shop_supplier' AS table_name, coalesce(CAST(supplier_id AS VARCHAR), 'NULL') AS key_text, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
       CASE WHEN supplier_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM (SELECT supplier_id, name, email, phone, count(*) AS copies FROM shop_supplier GROUP BY ALL)
GROUP BY supplier_id HAVING sum(copies) > 1 OR supplier_id IS NULL
UNION ALL
SELECT 'product' AS table_name, coalesce(CAST(product_id AS VARCHAR), 'NULL') AS key_text, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
       CASE WHEN product_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM (SELECT product_id, model, brand, size_mm, price, category, color, material, lenstype, count(*) AS copies FROM product GROUP BY ALL)
GROUP BY product_id HAVING sum(copies) > 1 OR product_id IS NULL
UNION ALL
SELECT 'warranty' AS table_name, coalesce(CAST(warr_no AS VARCHAR), 'NULL') AS key_text, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
       CASE WHEN warr_no IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM (SELECT warr_no, period, status, coverage_details, refund_amt, count(*) AS copies FROM warranty GROUP BY ALL)
GROUP BY warr_no HAVING sum(copies) > 1 OR warr_no IS NULL
UNION ALL
SELECT 'prescription' AS table_name, coalesce(CAST(prescription_id AS VARCHAR), 'NULL') AS key_text, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
       CASE WHEN prescription_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM (SELECT prescription_id, opti_emp_person_id, cust_person_id, issue_date, lens_type, left_details, right_details, opt_emp_id, opt_id, count(*) AS copies FROM prescription GROUP BY ALL)
GROUP BY prescription_id HAVING sum(copies) > 1 OR prescription_id IS NULL
UNION ALL
SELECT 'buys_details' AS table_name, coalesce(CAST(cust_person_id AS VARCHAR), 'NULL') || '|' || coalesce(CAST(product_id AS VARCHAR), 'NULL') || '|' || coalesce(CAST(buy_date AS VARCHAR), 'NULL') AS key_text, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
       CASE WHEN cust_person_id IS NULL OR product_id IS NULL OR buy_date IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM (SELECT cust_person_id, product_id, buy_date, warr_no, payment_method, total_sale_value, quantity, recorded_at, count(*) AS copies FROM buys_details GROUP BY ALL)
GROUP BY cust_person_id, product_id, buy_date HAVING sum(copies) > 1 OR cust_person_id IS NULL OR product_id IS NULL OR buy_date IS NULL
UNION ALL
SELECT 'sells_details' AS table_name, coalesce(CAST(emp_person_id AS VARCHAR), 'NULL') || '|' || coalesce(CAST(product_id AS VARCHAR), 'NULL') || '|' || coalesce(CAST(date_sold AS VARCHAR), 'NULL') AS key_text, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
       CASE WHEN emp_person_id IS NULL OR product_id IS NULL OR date_sold IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM (SELECT emp_person_id, product_id, date_sold, quantity, recorded_at, count(*) AS copies FROM sells_details GROUP BY ALL)
GROUP BY emp_person_id, product_id, date_sold HAVING sum(copies) > 1 OR emp_person_id IS NULL OR product_id IS NULL OR date_sold IS NULL
UNION ALL
SELECT 'supplies_details' AS table_name, coalesce(CAST(supplier_id AS VARCHAR), 'NULL') || '|' || coalesce(CAST(product_id AS VARCHAR), 'NULL') || '|' || coalesce(CAST(supply_date AS VARCHAR), 'NULL') AS key_text, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
       CASE WHEN supplier_id IS NULL OR product_id IS NULL OR supply_date IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM (SELECT supplier_id, product_id, supply_date, quantity, unit_cost, recorded_at, count(*) AS copies FROM supplies_details GROUP BY ALL)
GROUP BY supplier_id, product_id, supply_date HAVING sum(copies) > 1 OR supplier_id IS NULL OR product_id IS NULL OR supply_date IS NULL
