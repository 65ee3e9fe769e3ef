SELECT s.*, date_trunc('month', cost_date)::DATE AS month_start,
       product_name, category, supplier_id, shelf_life_days,
       (pallets_stored::DECIMAL(20, 2) * cost_per_pallet_day)::DECIMAL(23, 4) AS daily_cost
FROM storage_costs s JOIN products USING (product_id)
WHERE year(cost_date) IN (2024, 2025)
