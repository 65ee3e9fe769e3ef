-- uses: stored_days
WITH in_stock AS (
    SELECT product_id, shelf_life_days, cost_date, sum(daily_cost) AS cost,
           lag(cost_date) OVER (PARTITION BY product_id ORDER BY cost_date) IS DISTINCT FROM cost_date - 1 AS opens
    FROM stored_days
    GROUP BY product_id, shelf_life_days, cost_date
    HAVING sum(pallets_stored) > 0
)
SELECT product_id, min(cost_date) AS first_date, max(cost_date) AS last_date, count(*)::INT AS days,
       shelf_life_days, sum(cost) AS total_cost
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY product_id ORDER BY cost_date) AS spell FROM in_stock)
GROUP BY product_id, shelf_life_days, spell
HAVING count(*) > shelf_life_days
