-- Sales per purchase month as known five days after its end and as known now.
WITH ranked AS (
    SELECT *, date_trunc('month', buy_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closes,
           row_number() OVER (PARTITION BY cust_person_id, product_id, buy_date, recorded_at >= date_trunc('month', buy_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY
               ORDER BY recorded_at DESC, warr_no NULLS FIRST, payment_method NULLS FIRST, total_sale_value NULLS FIRST, quantity NULLS FIRST) AS place_in_time,
           row_number() OVER (PARTITION BY cust_person_id, product_id, buy_date
               ORDER BY recorded_at DESC, warr_no NULLS FIRST, payment_method NULLS FIRST, total_sale_value NULLS FIRST, quantity NULLS FIRST) AS place
    FROM buys_details
), closed AS (SELECT * FROM ranked WHERE recorded_at < closes AND place_in_time = 1), final AS (SELECT * FROM ranked WHERE place = 1)
SELECT strftime(f.buy_date, '%Y-%m') AS year_month,
       count(c.buy_date) AS closed_lines, sum(c.quantity)::BIGINT AS closed_units, sum(c.total_sale_value)::DECIMAL(38,2) AS closed_value,
       count(*) AS final_lines, sum(f.quantity)::BIGINT AS final_units, sum(f.total_sale_value)::DECIMAL(38,2) AS final_value,
       count(*) FILTER (WHERE c.buy_date IS NOT NULL AND (c.warr_no IS DISTINCT FROM f.warr_no OR c.payment_method IS DISTINCT FROM f.payment_method
           OR c.total_sale_value IS DISTINCT FROM f.total_sale_value OR c.quantity IS DISTINCT FROM f.quantity)) AS revised_lines
FROM final f LEFT JOIN closed c USING (cust_person_id, product_id, buy_date) GROUP BY 1
