-- Purchase history summary of every customer, buyers or not.
SELECT c.cust_person_id, c.cust_id, count(b.cust_person_id) AS lines, sum(b.quantity)::BIGINT AS units,
       sum(b.total_sale_value)::DECIMAL(38,2) AS spend, min(b.buy_date) AS first_buy, max(b.buy_date) AS last_buy,
       count(DISTINCT b.product_id) AS distinct_products
FROM shop_customer c LEFT JOIN buys_details b ON b.cust_person_id = c.cust_person_id
GROUP BY c.cust_person_id, c.cust_id ORDER BY 1
