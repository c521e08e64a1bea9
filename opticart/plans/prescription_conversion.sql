-- Share of each optometrist's prescriptions followed within 90 days by a purchase of the same customer.
SELECT r.opti_emp_person_id, count(*) AS prescriptions,
       count(CASE WHEN EXISTS (
           SELECT 1 FROM buys_details b WHERE b.cust_person_id = r.cust_person_id
             AND b.buy_date BETWEEN r.issue_date AND r.issue_date + INTERVAL 90 DAY) THEN 1 END) AS converted,
       converted::DOUBLE / prescriptions AS conversion_rate
FROM prescription r
WHERE r.issue_date IS NOT NULL AND r.opti_emp_person_id IS NOT NULL
GROUP BY 1 ORDER BY 1
