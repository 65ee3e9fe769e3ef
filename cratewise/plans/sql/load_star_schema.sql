WITH judged_products AS (
    SELECT product_id, [if(supplier_id IN (SELECT supplier_id FROM suppliers), NULL, 'supplier_id')] AS faults
    FROM products
), judged_orders AS (
    SELECT order_id, [if(customer_id IN (SELECT customer_id FROM customers), NULL, 'customer_id'),
                      if(year(order_date) IN (2024, 2025), NULL, 'order_date')] AS faults
    FROM order_headers
), good_products AS (
    SELECT product_id FROM judged_products WHERE list_count(faults) = 0
), good_orders AS (
    SELECT order_id FROM judged_orders WHERE list_count(faults) = 0
), judged AS (
    SELECT 'products' AS table_name, product_id AS row_id, faults FROM judged_products
    UNION ALL SELECT 'order_headers', order_id, faults FROM judged_orders
    UNION ALL SELECT 'suppliers', supplier_id, [] FROM suppliers
    UNION ALL SELECT 'customers', customer_id, [] FROM customers
    UNION ALL SELECT 'deliveries', delivery_id, [if(order_id IN (FROM good_orders), NULL, 'order_id')] FROM deliveries
    UNION ALL
    SELECT 'order_lines', order_line_id, [if(order_id IN (FROM good_orders), NULL, 'order_id'),
                                          if(product_id IN (FROM good_products), NULL, 'product_id')]
    FROM order_lines
    UNION ALL
    SELECT 'storage_costs', storage_cost_id, [if(year(cost_date) IN (2024, 2025), NULL, 'cost_date'),
                                              if(product_id IN (FROM good_products), NULL, 'product_id')]
    FROM storage_costs
)
SELECT table_name, row_id, list_count(faults) = 0 AS loaded, list_aggregate(faults, 'string_agg', '|') AS broken_columns
FROM judged
