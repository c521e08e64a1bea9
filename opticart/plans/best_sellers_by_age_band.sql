-- The three most-bought models per ten-year customer age band on 2026-01-15.
WITH persons AS (
    SELECT person_id, any_value(dob) AS dob FROM person
    WHERE person_id IN (SELECT cust_person_id FROM shop_customer) GROUP BY person_id
), aged AS (
    SELECT person_id,
           year(DATE '2026-01-15') - year(dob)
             - CASE WHEN month(DATE '2026-01-15') < month(dob)
                      OR (month(DATE '2026-01-15') = month(dob) AND day(DATE '2026-01-15') < day(dob)) THEN 1 ELSE 0 END AS age
    FROM persons WHERE dob IS NOT NULL
), per_model AS (
    SELECT (a.age // 10 * 10)::VARCHAR || '-' || (a.age // 10 * 10 + 9)::VARCHAR AS age_band, p.model,
           sum(b.quantity)::BIGINT AS units
    FROM buys_details b JOIN aged a ON a.person_id = b.cust_person_id JOIN product p ON p.product_id = b.product_id
    WHERE a.age BETWEEN 0 AND 120
    GROUP BY 1, 2
), ranked AS (
    SELECT age_band, row_number() OVER (PARTITION BY age_band ORDER BY units DESC NULLS LAST, model NULLS LAST)::INT AS rank,
           model, units
    FROM per_model
)
SELECT * FROM ranked WHERE rank <= 3 ORDER BY age_band, rank
