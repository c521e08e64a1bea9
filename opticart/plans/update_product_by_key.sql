-- The product table with product 100015's size_mm set to '10 inches'.
SELECT product_id, model, brand, CASE WHEN product_id = 100015 THEN '10 inches' ELSE size_mm END AS size_mm,
       price, category, color, material, lenstype
FROM product
