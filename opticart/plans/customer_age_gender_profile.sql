-- Customers, buyers and spend by ten-year age band on 2026-01-15 and conformed gender.
WITH persons AS (
    SELECT person_id, any_value(dob) AS dob, any_value(gender) AS gender FROM person
    WHERE person_id IN (SELECT cust_person_id FROM shop_customer) GROUP BY person_id
), aged AS (
    SELECT person_id, gender,
           year(DATE '2026-01-15') - year(dob)
             - CASE WHEN month(DATE '2026-01-15') < month(dob)
                      OR (month(DATE '2026-01-15') = month(dob) AND day(DATE '2026-01-15') < day(dob)) THEN 1 ELSE 0 END AS age
    FROM persons
), banded AS (
    SELECT person_id,
           CASE WHEN age BETWEEN 0 AND 120 THEN (age // 10 * 10)::VARCHAR || '-' || (age // 10 * 10 + 9)::VARCHAR ELSE 'unknown' END AS age_band,
           CASE WHEN gender IS NULL OR trim(gender) = '' THEN 'unknown'
                WHEN lower(trim(gender)) IN ('f', 'female') THEN 'F'
                WHEN lower(trim(gender)) IN ('m', 'male') THEN 'M' ELSE 'other' END AS gender
    FROM aged
), per_customer AS (
    SELECT cust_person_id, count(*) AS lines, sum(total_sale_value) AS spend FROM buys_details GROUP BY 1
)
SELECT age_band, gender, count(*) AS customers, count(CASE WHEN lines > 0 THEN 1 END) AS buyers,
       sum(spend)::DECIMAL(38,2) AS spend
FROM banded LEFT JOIN per_customer ON per_customer.cust_person_id = banded.person_id
GROUP BY 1, 2 ORDER BY 1, 2
