-- uses: sales, delivery_performance_view, stored_days
SELECT 'total_margin' AS metric, sum(margin) AS value FROM sales
UNION ALL SELECT 'orange_products', count(DISTINCT product_name) FROM sales WHERE product_name ILIKE '%orange%'
UNION ALL SELECT 'wholesale_revenue', sum(revenue) FROM sales WHERE channel = 'Wholesale'
UNION ALL SELECT 'south_margin', sum(margin) FROM sales WHERE region = 'South'
UNION ALL SELECT 'ecommerce_products', count(DISTINCT product_name) FROM sales WHERE channel = 'Ecommerce'
UNION ALL SELECT 'cartons', sum(qty_cartons)::BIGINT FROM sales
UNION ALL SELECT 'on_time_pct', round(sum(on_time::INT) * 1000 / count(on_time))::INT * 0.1
FROM delivery_performance_view
UNION ALL SELECT 'excursions', count(*) FROM delivery_performance_view WHERE temp_excursion
UNION ALL SELECT 'central_delay_hours', round(sum(delay_hours) * 100 / count(delay_hours))::BIGINT * 0.01
FROM delivery_performance_view WHERE region = 'Central'
UNION ALL SELECT 'storage_cost', round(sum(daily_cost), 2) FROM stored_days
