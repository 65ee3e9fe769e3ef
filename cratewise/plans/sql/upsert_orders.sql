-- uses: import_orders
SELECT order_id, customer_id, order_date, source, status, action, count(qty_cartons) AS line_count,
       coalesce(sum(unit_price::DECIMAL(23, 2) * qty_cartons), 0) AS revenue
FROM (
    SELECT *, if(order_id IN (SELECT order_id FROM order_headers), 'updated', 'inserted') AS action
    FROM import_orders
    UNION ALL BY NAME
    SELECT *, 'kept' AS action
    FROM order_headers LEFT JOIN order_lines USING (order_id)
    WHERE order_id NOT IN (SELECT order_id FROM import_orders)
)
GROUP BY ALL
