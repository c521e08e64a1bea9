-- Top three models bought by customers aged 30 to 40 on 2026-01-15.
WITH people AS (
    SELECT DISTINCT person_id FROM person
    WHERE dob IS NOT NULL
      AND year(DATE '2026-01-15') - year(dob)
          - CASE WHEN month(DATE '2026-01-15') < month(dob)
                   OR (month(DATE '2026-01-15') = month(dob) AND day(DATE '2026-01-15') < day(dob)) THEN 1 ELSE 0 END
          BETWEEN 30 AND 40
      AND person_id IN (SELECT cust_person_id FROM shop_customer)
), best AS (
    SELECT p.model, sum(b.quantity)::BIGINT AS total_purchased
    FROM buys_details b JOIN product p ON b.product_id = p.product_id
    WHERE b.cust_person_id IN (SELECT person_id FROM people)
    GROUP BY p.model
    ORDER BY total_purchased DESC NULLS LAST, model NULLS LAST
    LIMIT 3
)
SELECT * FROM best
UNION ALL SELECT 'No data', 0 WHERE NOT EXISTS (SELECT 1 FROM best)
ORDER BY total_purchased DESC NULLS LAST, model NULLS LAST
