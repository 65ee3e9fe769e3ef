-- uses: stored_days
SELECT storage_cost_id, cost_date, year(cost_date)::INT AS year, month(cost_date)::INT AS month,
       monthname(cost_date) AS month_name, product_id, product_name, category,
       pallets_stored, cost_per_pallet_day, daily_cost
FROM stored_days
