-- Units on hand, mean daily units bought over the last 90 days of purchase data, and days of cover.
WITH last AS (SELECT max(buy_date) AS d FROM buys_details),
sums AS (
    SELECT p.product_id, p.model,
           coalesce((SELECT sum(quantity) FROM supplies_details x WHERE x.product_id = p.product_id), 0)
         - coalesce((SELECT sum(quantity) FROM buys_details x WHERE x.product_id = p.product_id), 0) AS on_hand,
           coalesce((SELECT sum(quantity) FROM buys_details x WHERE x.product_id = p.product_id
                       AND x.buy_date > (SELECT d FROM last) - INTERVAL 90 DAY), 0) / 90.0 AS daily_units
    FROM product p
)
SELECT product_id, model, on_hand::BIGINT AS on_hand, daily_units::DOUBLE AS daily_units,
       CASE WHEN daily_units > 0 AND on_hand > 0 THEN on_hand / daily_units END AS days_of_cover
FROM sums ORDER BY product_id
