-- List-price revenue and units by year and quarter with yearly subtotals and a grand total.
SELECT year(b.buy_date)::INT AS buy_year, quarter(b.buy_date)::INT AS buy_quarter, count(*) AS lines,
       sum(b.quantity)::BIGINT AS units, sum(b.quantity * p.price)::DECIMAL(38,2) AS revenue
FROM buys_details b JOIN product p ON b.product_id = p.product_id
GROUP BY ROLLUP (year(b.buy_date), quarter(b.buy_date))
HAVING count(*) > 0
ORDER BY buy_year NULLS LAST, buy_quarter NULLS LAST
