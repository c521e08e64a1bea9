-- Per supplier: deliveries, those followed by a purchase of the product, and days to that next purchase.
WITH deliveries AS (
    SELECT s.supplier_id, s.product_id, s.supply_date,
           (SELECT min(b.buy_date) FROM buys_details b WHERE b.product_id = s.product_id AND b.buy_date >= s.supply_date) AS next_sale
    FROM supplies_details s WHERE s.supply_date IS NOT NULL
)
SELECT supplier_id, count(*) AS deliveries, count(next_sale) AS sold_after,
       avg(date_diff('day', supply_date, next_sale)) AS mean_days_to_sale,
       max(date_diff('day', supply_date, next_sale))::INT AS max_days_to_sale
FROM deliveries GROUP BY supplier_id ORDER BY supplier_id
