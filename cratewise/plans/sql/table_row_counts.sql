SELECT 'suppliers' AS table_name, count(*) AS row_count FROM suppliers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'order_headers', count(*) FROM order_headers
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'deliveries', count(*) FROM deliveries
UNION ALL SELECT 'storage_costs', count(*) FROM storage_costs
UNION ALL SELECT 'query_audit', count(*) FROM query_audit
