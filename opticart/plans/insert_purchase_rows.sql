-- Status of each purchase line recorded from 2025-07-01 when inserted into the lines recorded before it.
WITH existing AS (SELECT * FROM buys_details WHERE recorded_at < TIMESTAMP '2025-07-01 00:00:00'),
batch AS (SELECT * FROM buys_details WHERE NOT (recorded_at < TIMESTAMP '2025-07-01 00:00:00')),
repeats AS (
    SELECT cust_person_id, product_id, buy_date FROM batch
    WHERE cust_person_id IS NOT NULL AND product_id IS NOT NULL AND buy_date IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
)
SELECT b.*,
    CASE WHEN b.cust_person_id IS NULL OR b.product_id IS NULL OR b.buy_date IS NULL THEN 'null_key'
         WHEN EXISTS (SELECT 1 FROM existing e WHERE e.cust_person_id = b.cust_person_id AND e.product_id = b.product_id AND e.buy_date = b.buy_date) THEN 'key_exists'
         WHEN EXISTS (SELECT 1 FROM repeats r WHERE r.cust_person_id = b.cust_person_id AND r.product_id = b.product_id AND r.buy_date = b.buy_date) THEN 'repeated_in_batch'
         WHEN b.cust_person_id NOT IN (SELECT cust_person_id FROM shop_customer)
           OR b.product_id NOT IN (SELECT product_id FROM product)
           OR (b.warr_no IS NOT NULL AND b.warr_no NOT IN (SELECT warr_no FROM warranty)) THEN 'orphan'
         ELSE 'inserted' END AS status
FROM batch b
