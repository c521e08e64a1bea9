-- Load lateness of detail rows per table and business month (late means more than 7 days).
SELECT 'buys_details' AS table_name, strftime(buy_date, '%Y-%m') AS year_month, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', buy_date, CAST(recorded_at AS DATE)) > 7) AS late_rows,
       max(date_diff('day', buy_date, CAST(recorded_at AS DATE)))::INT AS max_lag_days,
       (count(*) FILTER (WHERE date_diff('day', buy_date, CAST(recorded_at AS DATE)) > 7))::DOUBLE / count(*) AS late_share
FROM buys_details WHERE buy_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sells_details' AS table_name, strftime(date_sold, '%Y-%m') AS year_month, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', date_sold, CAST(recorded_at AS DATE)) > 7) AS late_rows,
       max(date_diff('day', date_sold, CAST(recorded_at AS DATE)))::INT AS max_lag_days,
       (count(*) FILTER (WHERE date_diff('day', date_sold, CAST(recorded_at AS DATE)) > 7))::DOUBLE / count(*) AS late_share
FROM sells_details WHERE date_sold IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'supplies_details' AS table_name, strftime(supply_date, '%Y-%m') AS year_month, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', supply_date, CAST(recorded_at AS DATE)) > 7) AS late_rows,
       max(date_diff('day', supply_date, CAST(recorded_at AS DATE)))::INT AS max_lag_days,
       (count(*) FILTER (WHERE date_diff('day', supply_date, CAST(recorded_at AS DATE)) > 7))::DOUBLE / count(*) AS late_share
FROM supplies_details WHERE supply_date IS NOT NULL GROUP BY 2
