SELECT *, orphan_lines + empty_orders + dates_missing + null_money = 0 AND delivery_count = order_count AS passed
FROM (
    SELECT (SELECT count(*) FROM order_headers) AS order_count,
           (SELECT count(*) FROM order_headers WHERE source = 'accounting_import') AS imported_orders,
           count(*) AS line_count,
           (SELECT count(*) FROM deliveries) AS delivery_count,
           (SELECT count(*) FROM storage_costs) AS storage_count,
           (SELECT count(*) FROM order_lines ANTI JOIN order_headers USING (order_id)) AS orphan_lines,
           (SELECT count(*) FROM order_headers ANTI JOIN order_lines USING (order_id)) AS empty_orders,
           (SELECT count(*) FROM order_headers WHERE year(order_date) NOT IN (2024, 2025)) AS dates_missing,
           min(margin)::DECIMAL(24, 2) AS min_margin,
           (sign(sum(margin)) * ((abs(sum(margin) * 200)::HUGEINT + count(margin)) // (2 * count(margin)))
               ::DECIMAL(24) * 0.01)::DECIMAL(24, 2) AS avg_margin,
           count(*) FILTER (unit_price IS NULL OR unit_cost IS NULL) AS null_money
    FROM (SELECT *, (unit_price - unit_cost)::DECIMAL(24, 2) * qty_cartons AS margin FROM order_lines)
)
