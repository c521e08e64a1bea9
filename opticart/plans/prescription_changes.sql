-- Lens powers (sphere plus half the cylinder) and their change since the customer's previous prescription.
WITH plain AS (
    SELECT *, upper(regexp_replace(left_details, '\s', '', 'g')) AS l, upper(regexp_replace(right_details, '\s', '', 'g')) AS r FROM prescription
), powers AS (
    SELECT prescription_id, cust_person_id, issue_date,
           (TRY_CAST(regexp_extract(l, 'SPH([+-]?[0-9.]+)', 1) AS DECIMAL(7,3))
            + coalesce(TRY_CAST(regexp_extract(l, 'CYL([+-]?[0-9.]+)', 1) AS DECIMAL(7,3)) * 0.5, 0))::DECIMAL(7,3) AS left_power,
           (TRY_CAST(regexp_extract(r, 'SPH([+-]?[0-9.]+)', 1) AS DECIMAL(7,3))
            + coalesce(TRY_CAST(regexp_extract(r, 'CYL([+-]?[0-9.]+)', 1) AS DECIMAL(7,3)) * 0.5, 0))::DECIMAL(7,3) AS right_power
    FROM plain
)
SELECT p.prescription_id, p.left_power, p.right_power, b.prescription_id AS previous_id, date_diff('day', b.issue_date, p.issue_date) AS days_since,
       p.left_power - b.left_power AS left_change, p.right_power - b.right_power AS right_change
FROM powers p LEFT JOIN powers b ON b.cust_person_id = p.cust_person_id AND b.prescription_id = (
    SELECT x.prescription_id FROM powers x
    WHERE p.issue_date IS NOT NULL AND x.cust_person_id = p.cust_person_id AND (x.issue_date, x.prescription_id) < (p.issue_date, p.prescription_id) AND x.issue_date IS NOT NULL
    ORDER BY x.issue_date DESC, x.prescription_id DESC LIMIT 1)
