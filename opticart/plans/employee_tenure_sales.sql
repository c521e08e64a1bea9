-- Sale rows and units per employee by completed years from hire to sale.
WITH dated AS (
    SELECT emp_person_id, quantity, CASE WHEN hire_date <= date_sold THEN (
        SELECT max(n) FROM range(0, 100) t(n) WHERE (hire_date + to_years(n::INT))::DATE <= date_sold) END AS tenure_years
    FROM sells_details JOIN employee USING (emp_person_id)
)
SELECT emp_person_id, tenure_years::INT AS tenure_years, count(*) AS lines, sum(quantity)::BIGINT AS units FROM dated GROUP BY 1, 2
