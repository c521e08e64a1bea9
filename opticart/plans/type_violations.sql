-- Values breaking declared text lengths, numeric ranges or date sanity, per table, column and rule.
SELECT 'person' AS table_name, 'f_name' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(f_name) AS VARCHAR) AS example
FROM person WHERE length(f_name) > 100 HAVING count(*) > 0
UNION ALL
SELECT 'person' AS table_name, 'l_name' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(l_name) AS VARCHAR) AS example
FROM person WHERE length(l_name) > 100 HAVING count(*) > 0
UNION ALL
SELECT 'person' AS table_name, 'dob' AS column_name, 'implausible_date' AS rule, count(*) AS violations, CAST(min(dob) AS VARCHAR) AS example
FROM person WHERE (dob > DATE '2026-12-31' OR dob < DATE '1901-01-01') HAVING count(*) > 0
UNION ALL
SELECT 'person' AS table_name, 'gender' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(gender) AS VARCHAR) AS example
FROM person WHERE length(gender) > 10 HAVING count(*) > 0
UNION ALL
SELECT 'person' AS table_name, 'street' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(street) AS VARCHAR) AS example
FROM person WHERE length(street) > 255 HAVING count(*) > 0
UNION ALL
SELECT 'person' AS table_name, 'city' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(city) AS VARCHAR) AS example
FROM person WHERE length(city) > 100 HAVING count(*) > 0
UNION ALL
SELECT 'person' AS table_name, 'state' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(state) AS VARCHAR) AS example
FROM person WHERE length(state) > 100 HAVING count(*) > 0
UNION ALL
SELECT 'person' AS table_name, 'zip' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(zip) AS VARCHAR) AS example
FROM person WHERE length(zip) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'person_contact' AS table_name, 'phone' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(phone) AS VARCHAR) AS example
FROM person_contact WHERE length(phone) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'person_contact' AS table_name, 'email' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(email) AS VARCHAR) AS example
FROM person_contact WHERE length(email) > 255 HAVING count(*) > 0
UNION ALL
SELECT 'shop_customer' AS table_name, 'cust_id' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(cust_id) AS VARCHAR) AS example
FROM shop_customer WHERE length(cust_id) > 50 HAVING count(*) > 0
UNION ALL
SELECT 'employee' AS table_name, 'emp_id' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(emp_id) AS VARCHAR) AS example
FROM employee WHERE length(emp_id) > 50 HAVING count(*) > 0
UNION ALL
SELECT 'employee' AS table_name, 'position' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(position) AS VARCHAR) AS example
FROM employee WHERE length(position) > 100 HAVING count(*) > 0
UNION ALL
SELECT 'employee' AS table_name, 'salary' AS column_name, 'out_of_range' AS rule, count(*) AS violations, CAST(min(salary) AS VARCHAR) AS example
FROM employee WHERE abs(salary) >= 100000000 HAVING count(*) > 0
UNION ALL
SELECT 'employee' AS table_name, 'hire_date' AS column_name, 'implausible_date' AS rule, count(*) AS violations, CAST(min(hire_date) AS VARCHAR) AS example
FROM employee WHERE (hire_date > DATE '2026-12-31') HAVING count(*) > 0
UNION ALL
SELECT 'employee' AS table_name, 'sales_target' AS column_name, 'out_of_range' AS rule, count(*) AS violations, CAST(min(sales_target) AS VARCHAR) AS example
FROM employee WHERE abs(sales_target) >= 100000000 HAVING count(*) > 0
UNION ALL
SELECT 'optometrist' AS table_name, 'opt_emp_id' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(opt_emp_id) AS VARCHAR) AS example
FROM optometrist WHERE length(opt_emp_id) > 50 HAVING count(*) > 0
UNION ALL
SELECT 'optometrist' AS table_name, 'opt_id' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(opt_id) AS VARCHAR) AS example
FROM optometrist WHERE length(opt_id) > 50 HAVING count(*) > 0
UNION ALL
SELECT 'optometrist' AS table_name, 'lisence_no' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(lisence_no) AS VARCHAR) AS example
FROM optometrist WHERE length(lisence_no) > 100 HAVING count(*) > 0
UNION ALL
SELECT 'shop_supplier' AS table_name, 'name' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(name) AS VARCHAR) AS example
FROM shop_supplier WHERE length(name) > 255 HAVING count(*) > 0
UNION ALL
SELECT 'shop_supplier' AS table_name, 'email' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(email) AS VARCHAR) AS example
FROM shop_supplier WHERE length(email) > 255 HAVING count(*) > 0
UNION ALL
SELECT 'shop_supplier' AS table_name, 'phone' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(phone) AS VARCHAR) AS example
FROM shop_supplier WHERE length(phone) > 20 HAVING count(*) > 0
UNION ALL
SELECT 'product' AS table_name, 'model' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(model) AS VARCHAR) AS example
FROM product WHERE length(model) > 100 HAVING count(*) > 0
UNION ALL
SELECT 'product' AS table_name, 'brand' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(brand) AS VARCHAR) AS example
FROM product WHERE length(brand) > 100 HAVING count(*) > 0
UNION ALL
SELECT 'product' AS table_name, 'size_mm' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(size_mm) AS VARCHAR) AS example
FROM product WHERE length(size_mm) > 50 HAVING count(*) > 0
UNION ALL
SELECT 'product' AS table_name, 'price' AS column_name, 'out_of_range' AS rule, count(*) AS violations, CAST(min(price) AS VARCHAR) AS example
FROM product WHERE abs(price) >= 100000000 HAVING count(*) > 0
UNION ALL
SELECT 'product' AS table_name, 'category' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(category) AS VARCHAR) AS example
FROM product WHERE length(category) > 100 HAVING count(*) > 0
UNION ALL
SELECT 'product' AS table_name, 'color' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(color) AS VARCHAR) AS example
FROM product WHERE length(color) > 50 HAVING count(*) > 0
UNION ALL
SELECT 'product' AS table_name, 'material' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(material) AS VARCHAR) AS example
FROM product WHERE length(material) > 100 HAVING count(*) > 0
UNION ALL
SELECT 'product' AS table_name, 'lenstype' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(lenstype) AS VARCHAR) AS example
FROM product WHERE length(lenstype) > 100 HAVING count(*) > 0
UNION ALL
SELECT 'warranty' AS table_name, 'warr_no' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(warr_no) AS VARCHAR) AS example
FROM warranty WHERE length(warr_no) > 100 HAVING count(*) > 0
UNION ALL
SELECT 'warranty' AS table_name, 'period' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(period) AS VARCHAR) AS example
FROM warranty WHERE length(period) > 100 HAVING count(*) > 0
UNION ALL
SELECT 'warranty' AS table_name, 'status' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(status) AS VARCHAR) AS example
FROM warranty WHERE length(status) > 50 HAVING count(*) > 0
UNION ALL
SELECT 'warranty' AS table_name, 'refund_amt' AS column_name, 'out_of_range' AS rule, count(*) AS violations, CAST(min(refund_amt) AS VARCHAR) AS example
FROM warranty WHERE abs(refund_amt) >= 100000000 HAVING count(*) > 0
UNION ALL
SELECT 'prescription' AS table_name, 'issue_date' AS column_name, 'implausible_date' AS rule, count(*) AS violations, CAST(min(issue_date) AS VARCHAR) AS example
FROM prescription WHERE (issue_date > DATE '2026-12-31') HAVING count(*) > 0
UNION ALL
SELECT 'prescription' AS table_name, 'lens_type' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(lens_type) AS VARCHAR) AS example
FROM prescription WHERE length(lens_type) > 100 HAVING count(*) > 0
UNION ALL
SELECT 'prescription' AS table_name, 'left_details' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(left_details) AS VARCHAR) AS example
FROM prescription WHERE length(left_details) > 100 HAVING count(*) > 0
UNION ALL
SELECT 'prescription' AS table_name, 'right_details' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(right_details) AS VARCHAR) AS example
FROM prescription WHERE length(right_details) > 100 HAVING count(*) > 0
UNION ALL
SELECT 'prescription' AS table_name, 'opt_emp_id' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(opt_emp_id) AS VARCHAR) AS example
FROM prescription WHERE length(opt_emp_id) > 50 HAVING count(*) > 0
UNION ALL
SELECT 'prescription' AS table_name, 'opt_id' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(opt_id) AS VARCHAR) AS example
FROM prescription WHERE length(opt_id) > 50 HAVING count(*) > 0
UNION ALL
SELECT 'buys_details' AS table_name, 'buy_date' AS column_name, 'implausible_date' AS rule, count(*) AS violations, CAST(min(buy_date) AS VARCHAR) AS example
FROM buys_details WHERE (buy_date > DATE '2026-12-31') HAVING count(*) > 0
UNION ALL
SELECT 'buys_details' AS table_name, 'warr_no' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(warr_no) AS VARCHAR) AS example
FROM buys_details WHERE length(warr_no) > 100 HAVING count(*) > 0
UNION ALL
SELECT 'buys_details' AS table_name, 'payment_method' AS column_name, 'too_long' AS rule, count(*) AS violations, CAST(min(payment_method) AS VARCHAR) AS example
FROM buys_details WHERE length(payment_method) > 50 HAVING count(*) > 0
UNION ALL
SELECT 'buys_details' AS table_name, 'total_sale_value' AS column_name, 'out_of_range' AS rule, count(*) AS violations, CAST(min(total_sale_value) AS VARCHAR) AS example
FROM buys_details WHERE abs(total_sale_value) >= 100000000 HAVING count(*) > 0
UNION ALL
SELECT 'buys_details' AS table_name, 'quantity' AS column_name, 'out_of_range' AS rule, count(*) AS violations, CAST(min(quantity) AS VARCHAR) AS example
FROM buys_details WHERE (quantity < -99999 OR quantity > 99999) HAVING count(*) > 0
UNION ALL
SELECT 'sells_details' AS table_name, 'date_sold' AS column_name, 'implausible_date' AS rule, count(*) AS violations, CAST(min(date_sold) AS VARCHAR) AS example
FROM sells_details WHERE (date_sold > DATE '2026-12-31') HAVING count(*) > 0
UNION ALL
SELECT 'sells_details' AS table_name, 'quantity' AS column_name, 'out_of_range' AS rule, count(*) AS violations, CAST(min(quantity) AS VARCHAR) AS example
FROM sells_details WHERE (quantity < -99999 OR quantity > 99999) HAVING count(*) > 0
UNION ALL
SELECT 'supplies_details' AS table_name, 'supply_date' AS column_name, 'implausible_date' AS rule, count(*) AS violations, CAST(min(supply_date) AS VARCHAR) AS example
FROM supplies_details WHERE (supply_date > DATE '2026-12-31') HAVING count(*) > 0
UNION ALL
SELECT 'supplies_details' AS table_name, 'quantity' AS column_name, 'out_of_range' AS rule, count(*) AS violations, CAST(min(quantity) AS VARCHAR) AS example
FROM supplies_details WHERE (quantity < -99999 OR quantity > 99999) HAVING count(*) > 0
UNION ALL
SELECT 'supplies_details' AS table_name, 'unit_cost' AS column_name, 'out_of_range' AS rule, count(*) AS violations, CAST(min(unit_cost) AS VARCHAR) AS example
FROM supplies_details WHERE abs(unit_cost) >= 100000000 HAVING count(*) > 0
