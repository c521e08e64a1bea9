-- Products on at least 1% of all purchase lines, with their exact line counts.
SELECT product_id, count(*) AS approx_lines FROM buys_details GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM buys_details)
ORDER BY approx_lines DESC, product_id
