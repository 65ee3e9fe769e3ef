-- uses: stored_days
SELECT CASE grouping(category, product_id, month_start)
           WHEN 3 THEN 'category' WHEN 5 THEN 'product' WHEN 6 THEN 'month' ELSE 'all'
       END AS dimension,
       coalesce(category, product_id::VARCHAR, strftime(month_start, '%Y-%m'), 'all') AS value,
       count(*) AS row_count, coalesce(sum(pallets_stored), 0) AS pallet_days,
       round(coalesce(sum(daily_cost), 0), 2) AS total_cost
FROM stored_days
GROUP BY GROUPING SETS ((category), (product_id), (month_start), ())
