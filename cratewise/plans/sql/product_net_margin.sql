-- uses: sales, stored_days
SELECT product_id, month_start, coalesce(s.sold, 0)::BIGINT AS cartons, coalesce(s.earned, 0) AS margin,
       coalesce(h.paid, 0) AS storage_cost, margin - storage_cost AS net_margin,
       sum(net_margin) OVER (PARTITION BY product_id ORDER BY month_start) AS running_net_margin
FROM (SELECT product_id, month_start, sum(qty_cartons) AS sold, sum(margin) AS earned FROM sales GROUP BY ALL) s
FULL JOIN (SELECT product_id, month_start, sum(daily_cost) AS paid FROM stored_days GROUP BY ALL) h
    USING (product_id, month_start)
