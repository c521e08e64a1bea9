-- Each employee's yearly sales value against the yearly sales target.
SELECT s.emp_person_id, e.emp_id, year(s.date_sold)::INT AS sales_year, sum(s.quantity)::BIGINT AS units,
       sum(s.quantity * p.price)::DECIMAL(38,2) AS sales_value, any_value(e.sales_target) AS sales_target,
       CASE WHEN any_value(e.sales_target) <> 0 THEN sum(s.quantity * p.price)::DOUBLE / any_value(e.sales_target)::DOUBLE END AS attainment
FROM sells_details s JOIN product p ON p.product_id = s.product_id JOIN employee e ON e.emp_person_id = s.emp_person_id
GROUP BY s.emp_person_id, e.emp_id, year(s.date_sold)
ORDER BY 1, 3
