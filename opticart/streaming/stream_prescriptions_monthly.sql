-- Prescriptions and distinct customers per optometrist and calendar month of issue.
SELECT opti_emp_person_id, strftime(issue_date, '%Y-%m') AS year_month, count(*) AS prescriptions,
       count(DISTINCT cust_person_id) AS customers
FROM prescription WHERE issue_date IS NOT NULL GROUP BY 1, 2
