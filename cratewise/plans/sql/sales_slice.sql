-- uses: sales
SELECT order_line_id, order_id, order_date, city, product_name, qty_cartons, revenue, margin
FROM sales
WHERE channel = 'Wholesale' AND region = 'South' AND category = 'Citrus'
