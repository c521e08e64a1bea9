-- Purchase lines whose recorded value is more than 25% away from quantity times list price.
SELECT b.cust_person_id, b.product_id, b.buy_date, b.recorded_at, b.quantity,
       (b.quantity * p.price)::DECIMAL(21,2) AS expected, b.total_sale_value,
       (b.total_sale_value - b.quantity * p.price)::DECIMAL(22,2) AS gap
FROM buys_details b JOIN product p ON p.product_id = b.product_id
WHERE b.quantity * p.price IS NOT NULL AND b.total_sale_value IS NOT NULL
  AND (abs(b.total_sale_value - b.quantity * p.price) > 0.25 * abs(b.quantity * p.price)
       OR (b.quantity * p.price = 0 AND b.total_sale_value <> 0))
