-- uses: catalogue_names
SELECT rule, key_text, count(*) AS row_count
FROM (
    SELECT 'line_grain' AS rule, order_id || '|' || product_id AS key_text FROM order_lines
    UNION ALL SELECT 'delivery_grain', order_id::VARCHAR FROM deliveries
    UNION ALL SELECT 'storage_grain', product_id || '|' || cost_date FROM storage_costs
    UNION ALL SELECT 'supplier_name', supplier_name FROM suppliers
    UNION ALL SELECT 'suppliers', supplier_id::VARCHAR FROM suppliers
    UNION ALL SELECT 'products', product_id::VARCHAR FROM products
    UNION ALL SELECT 'customers', customer_id::VARCHAR FROM customers
    UNION ALL SELECT 'order_headers', order_id::VARCHAR FROM order_headers
    UNION ALL SELECT 'order_lines', order_line_id::VARCHAR FROM order_lines
    UNION ALL SELECT 'deliveries', delivery_id::VARCHAR FROM deliveries
    UNION ALL SELECT 'storage_costs', storage_cost_id::VARCHAR FROM storage_costs
)
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT 'canonical_name', canon, product_count FROM catalogue_names WHERE product_count > 1
