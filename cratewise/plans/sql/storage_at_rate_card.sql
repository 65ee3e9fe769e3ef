-- uses: stored_days
SELECT category, month_start,
       (CASE category
           WHEN 'Citrus' THEN 3.20 WHEN 'Berries' THEN 5.80 WHEN 'Pome' THEN 3.00 WHEN 'Tropical' THEN 3.60
           ELSE 3.50
       END)::DECIMAL(12, 2) AS card_rate,
       sum(pallets_stored) AS pallet_days, sum(daily_cost) AS billed_cost,
       pallet_days * card_rate AS card_cost, billed_cost - card_cost AS difference
FROM stored_days
GROUP BY category, month_start
