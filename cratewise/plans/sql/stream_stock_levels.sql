-- uses: stored_days
SELECT product_id, last_date, (sum(pallets_stored) FILTER (cost_date = last_date))::DECIMAL(20, 2) AS pallets,
       count(*) AS row_count, sum(daily_cost) AS cost_to_date
FROM (SELECT *, max(cost_date) OVER (PARTITION BY product_id) AS last_date FROM stored_days)
GROUP BY ALL
