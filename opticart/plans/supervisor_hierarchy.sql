-- Each employee's supervision chain: status, depth and top employee (recursive walk with a visited list).
WITH RECURSIVE emps AS (
    SELECT DISTINCT emp_person_id AS id, supervisor_emp_person_id AS sup FROM employee
), walk AS (
    SELECT id, id AS cur, 0 AS steps, [id] AS seen FROM emps
    UNION ALL
    SELECT w.id, e.sup, w.steps + 1, list_append(w.seen, e.sup)
    FROM walk w JOIN emps e ON e.id = w.cur
    WHERE e.sup IS NOT NULL AND NOT list_contains(w.seen, e.sup) AND e.sup IN (SELECT id FROM emps)
), last AS (
    SELECT id, arg_max(cur, steps) AS cur, max(steps) AS steps, arg_max(seen, steps) AS seen FROM walk GROUP BY id
)
SELECT l.id AS emp_person_id,
       CASE WHEN e.sup IS NULL THEN 'ok' WHEN e.sup NOT IN (SELECT id FROM emps) THEN 'dangling' ELSE 'cycle' END AS status,
       CASE WHEN e.sup IS NULL OR e.sup NOT IN (SELECT id FROM emps) THEN l.steps END::INT AS depth,
       CASE WHEN e.sup IS NULL OR e.sup NOT IN (SELECT id FROM emps) THEN l.cur END AS top_emp_person_id
FROM last l JOIN emps e ON e.id = l.cur
