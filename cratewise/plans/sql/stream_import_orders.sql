-- uses: import_orders
SELECT order_id, source_file, customer_id, order_date, count(*) AS line_count,
       sum(qty_cartons)::BIGINT AS cartons, sum(unit_price::DECIMAL(23, 2) * qty_cartons) AS revenue
FROM import_orders
GROUP BY ALL
