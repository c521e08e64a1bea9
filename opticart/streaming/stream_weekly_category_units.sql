-- Lines and units per conformed category over 7-day windows starting every day.
WITH lines AS (
    SELECT b.buy_date, b.quantity, coalesce(lower(trim(p.category)), 'unknown') AS category
    FROM buys_details b JOIN product p ON p.product_id = b.product_id
), spread AS (
    SELECT CAST(buy_date - CAST(k AS INTEGER) AS DATE) AS window_start, category, quantity
    FROM lines, (SELECT unnest(range(0, 7)) AS k)
)
SELECT window_start, CAST(window_start + 6 AS DATE) AS window_end, category, count(*) AS lines, sum(quantity)::BIGINT AS units
FROM spread GROUP BY window_start, category
