-- Suppliers that supply some product of every brand in the Eyeglasses category (relational division).
SELECT s.supplier_id, s.name FROM shop_supplier s
WHERE NOT EXISTS (
    SELECT 1 FROM product d
    WHERE d.category = 'Eyeglasses' AND d.brand IS NOT NULL
      AND NOT EXISTS (
          SELECT 1 FROM supplies_details sd JOIN product p ON p.product_id = sd.product_id
          WHERE sd.supplier_id = s.supplier_id AND p.category = 'Eyeglasses' AND p.brand = d.brand))
ORDER BY s.supplier_id
