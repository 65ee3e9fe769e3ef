-- uses: calendar_days
SELECT grid.product_id, stock_date, coalesce(sum(pallets_stored), 0)::DECIMAL(20, 2) AS pallets,
       pallets > 0 AS in_stock
FROM (SELECT product_id, unnest((SELECT list(date) FROM calendar_days)) AS stock_date FROM products) grid
LEFT JOIN storage_costs s ON s.product_id = grid.product_id AND cost_date = stock_date
GROUP BY grid.product_id, stock_date
