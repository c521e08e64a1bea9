-- Claim rate of labelled warranty plans per conformed length in months, lifetime and unknown apart.
WITH plans AS (
    SELECT lower(trim(status)) AS s, lower(period) AS p,
           CAST(nullif(regexp_extract(period, '[0-9]+'), '') AS DOUBLE) AS n
    FROM warranty WHERE lower(trim(status)) IN ('claimed', 'active', 'expired')
), sized AS (
    SELECT s, CASE WHEN p LIKE '%lifetime%' THEN 'lifetime'
                   WHEN n IS NULL THEN 'unknown'
                   WHEN regexp_matches(p, 'y(ea)?rs?') THEN CAST(CAST(n * 12 AS INTEGER) AS VARCHAR)
                   ELSE CAST(CAST(n AS INTEGER) AS VARCHAR) END AS period_months
    FROM plans
)
SELECT period_months, count(*) AS plans, count(*) FILTER (WHERE s = 'claimed') AS claimed,
       (count(*) FILTER (WHERE s = 'claimed'))::DOUBLE / count(*) AS claim_rate
FROM sized GROUP BY 1 ORDER BY 1
