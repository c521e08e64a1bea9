-- What each key of the newest lines recorded from 2025-07-01 does to the current lines recorded before it.
WITH before AS (SELECT * FROM buys_details WHERE recorded_at < TIMESTAMP '2025-07-01 00:00:00'),
after AS (SELECT * FROM buys_details WHERE NOT (recorded_at < TIMESTAMP '2025-07-01 00:00:00')),
cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cust_person_id, product_id, buy_date
        ORDER BY recorded_at DESC, warr_no NULLS FIRST, payment_method NULLS FIRST, total_sale_value NULLS FIRST, quantity NULLS FIRST) AS rn
        FROM before) WHERE rn = 1
), bat AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cust_person_id, product_id, buy_date
        ORDER BY recorded_at DESC, warr_no NULLS FIRST, payment_method NULLS FIRST, total_sale_value NULLS FIRST, quantity NULLS FIRST) AS rn
        FROM after) WHERE rn = 1
)
SELECT b.cust_person_id, b.product_id, b.buy_date,
       CASE WHEN c.cust_person_id IS NULL THEN 'insert'
            WHEN b.warr_no IS DISTINCT FROM c.warr_no OR b.payment_method IS DISTINCT FROM c.payment_method
              OR b.total_sale_value IS DISTINCT FROM c.total_sale_value OR b.quantity IS DISTINCT FROM c.quantity THEN 'update'
            ELSE 'same' END AS action
FROM bat b LEFT JOIN cur c ON c.cust_person_id = b.cust_person_id AND c.product_id = b.product_id AND c.buy_date = b.buy_date
