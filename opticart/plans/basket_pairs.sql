-- Product pairs sharing at least 20 baskets (customer and day), with supports and lift.
WITH items AS (
    SELECT DISTINCT cust_person_id, buy_date, product_id FROM buys_details WHERE product_id IS NOT NULL
), support AS (
    SELECT product_id, count(*) AS n FROM items GROUP BY product_id
), total AS (
    SELECT count(*) AS t FROM (SELECT DISTINCT cust_person_id, buy_date FROM items)
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM items a JOIN items b
      ON a.cust_person_id = b.cust_person_id AND a.buy_date = b.buy_date AND a.product_id < b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT p.product_a, p.product_b, p.baskets, sa.n AS support_a, sb.n AS support_b,
       p.baskets::DOUBLE * (SELECT t FROM total) / (sa.n::DOUBLE * sb.n::DOUBLE) AS lift
FROM pairs p JOIN support sa ON sa.product_id = p.product_a JOIN support sb ON sb.product_id = p.product_b
ORDER BY product_a, product_b
