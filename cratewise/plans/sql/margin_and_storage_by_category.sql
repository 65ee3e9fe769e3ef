-- uses: sales, stored_days
SELECT category, coalesce(margin, 0) AS total_margin, round(coalesce(cost, 0), 2) AS total_storage_cost,
       total_margin - total_storage_cost AS net_margin
FROM (SELECT category, sum(margin) AS margin FROM sales GROUP BY ALL)
FULL JOIN (SELECT category, sum(daily_cost) AS cost FROM stored_days GROUP BY ALL) USING (category)
