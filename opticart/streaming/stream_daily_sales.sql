-- Per purchase day, lines, units and recorded value of lines recorded within 30 days of the purchase.
SELECT buy_date, count(*) AS lines, sum(quantity)::BIGINT AS units, sum(total_sale_value)::DECIMAL(38,2) AS recorded_value
FROM buys_details WHERE recorded_at < CAST(buy_date + INTERVAL 31 DAY AS TIMESTAMP)
GROUP BY buy_date
