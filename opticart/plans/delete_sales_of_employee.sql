-- Staff sale rows left after deleting those of the smallest selling employee id.
SELECT * FROM sells_details
WHERE NOT coalesce(emp_person_id = (SELECT min(emp_person_id) FROM sells_details), false)
