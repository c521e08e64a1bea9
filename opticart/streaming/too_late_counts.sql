-- Purchase lines recorded 31 or more days after the purchase day, per purchase day.
SELECT buy_date, count(*) AS too_late FROM buys_details
WHERE NOT (recorded_at < CAST(buy_date + INTERVAL 31 DAY AS TIMESTAMP))
GROUP BY buy_date
