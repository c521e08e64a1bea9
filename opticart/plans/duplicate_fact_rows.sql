-- Exact repeats and conflicting versions of the declared key in the three detail tables.
SELECT 'buys_details' AS table_name, sum(rows)::BIGINT AS rows, sum(versions)::BIGINT AS distinct_rows,
       (sum(rows) - sum(versions))::BIGINT AS surplus_copies, count(*) FILTER (WHERE versions > 1) AS conflicting_keys,
       coalesce(sum(versions) FILTER (WHERE versions > 1), 0)::BIGINT AS conflicting_rows
FROM (SELECT cust_person_id, product_id, buy_date, count(*) AS versions, sum(copies) AS rows
      FROM (SELECT *, count(*) AS copies FROM (SELECT * FROM buys_details) GROUP BY ALL) GROUP BY cust_person_id, product_id, buy_date)
UNION ALL
SELECT 'sells_details' AS table_name, sum(rows)::BIGINT AS rows, sum(versions)::BIGINT AS distinct_rows,
       (sum(rows) - sum(versions))::BIGINT AS surplus_copies, count(*) FILTER (WHERE versions > 1) AS conflicting_keys,
       coalesce(sum(versions) FILTER (WHERE versions > 1), 0)::BIGINT AS conflicting_rows
FROM (SELECT emp_person_id, product_id, date_sold, count(*) AS versions, sum(copies) AS rows
      FROM (SELECT *, count(*) AS copies FROM (SELECT * FROM sells_details) GROUP BY ALL) GROUP BY emp_person_id, product_id, date_sold)
UNION ALL
SELECT 'supplies_details' AS table_name, sum(rows)::BIGINT AS rows, sum(versions)::BIGINT AS distinct_rows,
       (sum(rows) - sum(versions))::BIGINT AS surplus_copies, count(*) FILTER (WHERE versions > 1) AS conflicting_keys,
       coalesce(sum(versions) FILTER (WHERE versions > 1), 0)::BIGINT AS conflicting_rows
FROM (SELECT supplier_id, product_id, supply_date, count(*) AS versions, sum(copies) AS rows
      FROM (SELECT *, count(*) AS copies FROM (SELECT * FROM supplies_details) GROUP BY ALL) GROUP BY supplier_id, product_id, supply_date)
