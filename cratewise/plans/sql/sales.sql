SELECT l.*, customer_id, order_date, date_trunc('month', order_date)::DATE AS month_start,
       channel, region, city, category, product_name, brand, supplier_id,
       (unit_price::DECIMAL(23, 2) * qty_cartons)::DECIMAL(23, 2) AS revenue,
       (unit_cost::DECIMAL(23, 2) * qty_cartons)::DECIMAL(23, 2) AS cost,
       ((unit_price - unit_cost)::DECIMAL(24, 2) * qty_cartons)::DECIMAL(24, 2) AS margin
FROM order_lines l
JOIN order_headers USING (order_id)
JOIN customers USING (customer_id)
JOIN products USING (product_id)
WHERE year(order_date) IN (2024, 2025)
