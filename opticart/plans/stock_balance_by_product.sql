-- Units delivered, bought and sold by staff per catalogue product, with the delivered minus bought balance.
WITH sums AS (
    SELECT p.product_id, p.model,
           coalesce((SELECT sum(quantity) FROM supplies_details x WHERE x.product_id = p.product_id), 0)::BIGINT AS supplied,
           coalesce((SELECT sum(quantity) FROM buys_details x WHERE x.product_id = p.product_id), 0)::BIGINT AS bought,
           coalesce((SELECT sum(quantity) FROM sells_details x WHERE x.product_id = p.product_id), 0)::BIGINT AS sold_by_staff
    FROM product p
)
SELECT product_id, model, supplied, bought, sold_by_staff, supplied - bought AS balance FROM sums ORDER BY product_id
