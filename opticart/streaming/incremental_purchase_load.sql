-- One current row per purchase key: the newest recorded_at, ties to the smallest remaining columns.
SELECT cust_person_id, product_id, buy_date, warr_no, payment_method, total_sale_value, quantity, recorded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY cust_person_id, product_id, buy_date
        ORDER BY recorded_at DESC, warr_no NULLS FIRST, payment_method NULLS FIRST, total_sale_value NULLS FIRST, quantity NULLS FIRST) AS rn
    FROM buys_details
) WHERE rn = 1
