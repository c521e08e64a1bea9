-- List-price revenue and recorded sale value per brand and month.
SELECT strftime(b.buy_date, '%Y-%m') AS year_month, p.brand, count(*) AS lines, sum(b.quantity)::BIGINT AS units,
       sum(b.quantity * p.price)::DECIMAL(38,2) AS list_revenue, sum(b.total_sale_value)::DECIMAL(38,2) AS recorded_value
FROM buys_details b JOIN product p ON p.product_id = b.product_id
GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
