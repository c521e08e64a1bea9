-- Units and value sold by each employee and everyone below them; employees on a cycle keep only their own.
WITH RECURSIVE emps AS (
    SELECT DISTINCT emp_person_id AS id, supervisor_emp_person_id AS sup FROM employee
), walk AS (
    SELECT id, id AS cur, 0 AS steps, [id] AS seen FROM emps
    UNION ALL
    SELECT w.id, e.sup, w.steps + 1, list_append(w.seen, e.sup)
    FROM walk w JOIN emps e ON e.id = w.cur
    WHERE e.sup IS NOT NULL AND NOT list_contains(w.seen, e.sup) AND e.sup IN (SELECT id FROM emps)
), last AS (
    SELECT id, arg_max(cur, steps) AS cur FROM walk GROUP BY id
), cyclic AS (
    SELECT l.id FROM last l JOIN emps e ON e.id = l.cur WHERE e.sup IS NOT NULL AND e.sup IN (SELECT id FROM emps)
), own AS (
    SELECT e.id AS emp_person_id, coalesce(sum(s.quantity), 0)::BIGINT AS own_units,
           coalesce(sum(s.quantity * p.price), 0)::DECIMAL(38,2) AS own_value
    FROM emps e LEFT JOIN sells_details s ON s.emp_person_id = e.id LEFT JOIN product p ON p.product_id = s.product_id
    GROUP BY e.id
), member AS (
    SELECT cur AS boss, id AS member FROM walk WHERE id NOT IN (SELECT id FROM cyclic)
    UNION ALL SELECT id, id FROM cyclic
)
SELECT m.boss AS emp_person_id, count(*) AS team_size, any_value(b.own_units) AS own_units, any_value(b.own_value) AS own_value,
       sum(o.own_units)::BIGINT AS team_units, sum(o.own_value)::DECIMAL(38,2) AS team_value
FROM member m JOIN own o ON o.emp_person_id = m.member JOIN own b ON b.emp_person_id = m.boss
GROUP BY m.boss
