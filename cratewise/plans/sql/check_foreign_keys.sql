SELECT 'products' AS table_name, 'supplier_id' AS column_name, product_id AS row_id,
       supplier_id::VARCHAR AS missing_value
FROM products ANTI JOIN suppliers USING (supplier_id)
UNION ALL SELECT 'order_headers', 'customer_id', order_id, customer_id::VARCHAR
FROM order_headers ANTI JOIN customers USING (customer_id)
UNION ALL SELECT 'order_headers', 'order_date', order_id, order_date::VARCHAR
FROM order_headers WHERE year(order_date) NOT IN (2024, 2025)
UNION ALL SELECT 'order_lines', 'order_id', order_line_id, order_id::VARCHAR
FROM order_lines ANTI JOIN order_headers USING (order_id)
UNION ALL SELECT 'order_lines', 'product_id', order_line_id, product_id::VARCHAR
FROM order_lines ANTI JOIN products USING (product_id)
UNION ALL SELECT 'deliveries', 'order_id', delivery_id, order_id::VARCHAR
FROM deliveries ANTI JOIN order_headers USING (order_id)
UNION ALL SELECT 'storage_costs', 'cost_date', storage_cost_id, cost_date::VARCHAR
FROM storage_costs WHERE year(cost_date) NOT IN (2024, 2025)
UNION ALL SELECT 'storage_costs', 'product_id', storage_cost_id, product_id::VARCHAR
FROM storage_costs ANTI JOIN products USING (product_id)
