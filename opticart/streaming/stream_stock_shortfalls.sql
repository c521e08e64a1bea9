-- Each product's first day on which cumulative purchases exceed cumulative deliveries.
WITH moves AS (
    SELECT product_id, supply_date AS day, quantity AS delivered, NULL AS bought FROM supplies_details
    UNION ALL SELECT product_id, buy_date, NULL, quantity FROM buys_details
), daily AS (
    SELECT product_id, day, coalesce(sum(delivered), 0) - coalesce(sum(bought), 0) AS net FROM moves
    WHERE product_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
), stock AS (
    SELECT product_id, day, sum(net) OVER (PARTITION BY product_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stock
    FROM daily
)
SELECT product_id, min(day) AS first_short_date, arg_min(stock, day)::BIGINT AS stock_that_day
FROM stock WHERE stock < 0 GROUP BY product_id
