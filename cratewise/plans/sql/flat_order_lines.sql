SELECT order_line_id, order_date, customer_id, product_name AS product, qty_cartons, unit_price, unit_cost, order_id
FROM order_lines JOIN order_headers USING (order_id) JOIN products USING (product_id)
