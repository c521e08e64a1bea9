-- Product seasons whose customer units reach delivered units, years pooled.
WITH sold AS (
    SELECT product_id,
           CASE WHEN month(buy_date) IN (3,4,5) THEN 'Spring' WHEN month(buy_date) IN (6,7,8) THEN 'Summer'
                WHEN month(buy_date) IN (9,10,11) THEN 'Fall' ELSE 'Winter' END AS season,
           sum(quantity) AS total_sold
    FROM buys_details GROUP BY 1, 2
), supplied AS (
    SELECT product_id,
           CASE WHEN month(supply_date) IN (3,4,5) THEN 'Spring' WHEN month(supply_date) IN (6,7,8) THEN 'Summer'
                WHEN month(supply_date) IN (9,10,11) THEN 'Fall' ELSE 'Winter' END AS season,
           sum(quantity) AS total_supplied
    FROM supplies_details GROUP BY 1, 2
), kept AS (
    SELECT s.product_id, p.model, s.season, s.total_sold::BIGINT AS total_sold, d.total_supplied::BIGINT AS total_supplied
    FROM sold s JOIN supplied d ON s.product_id = d.product_id AND s.season = d.season
    JOIN product p ON p.product_id = s.product_id
    WHERE s.total_sold >= d.total_supplied
)
SELECT * FROM kept
UNION ALL SELECT 0, 'No data', 'No data', 0, 0 WHERE NOT EXISTS (SELECT 1 FROM kept)
ORDER BY season, product_id
