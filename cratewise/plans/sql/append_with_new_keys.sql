-- uses: import_orders
SELECT (SELECT coalesce(max(order_line_id), 0) FROM order_lines)
           + row_number() OVER (ORDER BY source_file, source_row) AS order_line_id,
       (SELECT coalesce(max(order_id), 0) FROM order_headers) + dense_rank() OVER (ORDER BY i.order_id) AS order_id,
       i.order_id AS source_order_ref, customer_id, order_date, product_id, qty_cartons, unit_price, unit_cost
FROM import_orders i
