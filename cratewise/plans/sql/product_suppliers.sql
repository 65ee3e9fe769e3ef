SELECT product_id, row_number() OVER (ORDER BY product_name, product_id) AS position,
       product_name, category, brand, supplier_id, supplier_name, country
FROM products JOIN suppliers USING (supplier_id)
