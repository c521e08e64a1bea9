-- Prescriptions whose copied optometrist codes disagree with the optometrist table.
SELECT p.prescription_id, p.opti_emp_person_id, p.opt_emp_id, p.opt_id, o.opt_emp_id AS file_opt_emp_id, o.opt_id AS file_opt_id
FROM prescription p JOIN optometrist o ON o.opti_emp_person_id = p.opti_emp_person_id
WHERE p.opt_emp_id IS DISTINCT FROM o.opt_emp_id OR p.opt_id IS DISTINCT FROM o.opt_id
