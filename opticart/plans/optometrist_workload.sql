-- Prescriptions per optometrist beside the mean per optometrist, rounded half up to cents.
WITH written AS (
    SELECT opti_emp_person_id, count(*) AS n FROM prescription WHERE prescription_id IS NOT NULL GROUP BY ALL
), workload AS (
    SELECT opti_emp_person_id, opt_emp_id, coalesce(n, 0) AS num_prescriptions
    FROM optometrist LEFT JOIN written USING (opti_emp_person_id)
), mean AS (
    SELECT ((sum(num_prescriptions) * 200 + count(*)) // (2 * count(*)))::DECIMAL(38,0) / 100 AS m FROM workload
)
SELECT *, (SELECT m FROM mean)::DECIMAL(10,2) AS avg_prescriptions_per_optometrist FROM workload
UNION ALL SELECT 0, 'No data', 0, 0 WHERE NOT EXISTS (SELECT 1 FROM workload)
ORDER BY num_prescriptions DESC, opti_emp_person_id
