-- Per quarter, the three best sellers by units and the three best by value.
WITH per_seller AS (
    SELECT s.emp_person_id, year(s.date_sold) || '-Q' || quarter(s.date_sold) AS quarter_label,
           sum(s.quantity) AS total_qty, sum(s.quantity * p.price) AS total_value
    FROM sells_details s JOIN product p ON s.product_id = p.product_id
    GROUP BY 1, 2
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY quarter_label ORDER BY total_qty DESC NULLS FIRST, total_value DESC NULLS FIRST, emp_person_id) AS qty_rank,
        row_number() OVER (PARTITION BY quarter_label ORDER BY total_value DESC NULLS FIRST, total_qty DESC NULLS FIRST, emp_person_id) AS value_rank
    FROM per_seller
), kept AS (
    SELECT r.quarter_label, r.emp_person_id, e.emp_id, r.total_qty::BIGINT AS total_qty,
           r.total_value::DECIMAL(38,2) AS total_value,
           CASE WHEN qty_rank <= 3 THEN 'Top-3-by-qty' END AS top_qty_flag,
           CASE WHEN value_rank <= 3 THEN 'Top-3-by-value' END AS top_value_flag
    FROM ranked r JOIN employee e ON r.emp_person_id = e.emp_person_id
    WHERE qty_rank <= 3 OR value_rank <= 3
)
SELECT * FROM kept
UNION ALL SELECT 'No data', NULL, 'No data', 0, 0, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM kept)
ORDER BY quarter_label, total_qty DESC NULLS FIRST, total_value DESC NULLS FIRST, emp_person_id
