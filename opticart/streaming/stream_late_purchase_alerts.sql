-- Purchase lines recorded more than 7 days after the purchase date.
SELECT cust_person_id, product_id, buy_date, recorded_at, date_diff('day', buy_date, CAST(recorded_at AS DATE))::INT AS lag_days
FROM buys_details WHERE date_diff('day', buy_date, CAST(recorded_at AS DATE)) > 7
