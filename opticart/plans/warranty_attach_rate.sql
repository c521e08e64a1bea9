-- Share of purchase lines with a warranty per product category and year.
SELECT p.category, year(b.buy_date)::INT AS buy_year, count(*) AS lines, count(b.warr_no) AS warranted,
       count(b.warr_no)::DOUBLE / count(*) AS attach_rate
FROM buys_details b JOIN product p ON p.product_id = b.product_id
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2
