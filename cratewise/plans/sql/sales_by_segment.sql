-- uses: sales
SELECT channel, region, category, count(*) AS line_count, coalesce(sum(qty_cartons), 0)::BIGINT AS cartons,
       coalesce(sum(revenue), 0) AS revenue, coalesce(sum(cost), 0) AS cost, coalesce(sum(margin), 0) AS margin,
       (round(sum(margin) * 100000 / nullif(sum(revenue) * 100, 0))::DECIMAL(29) * 0.1)::DECIMAL(30, 1)
           AS margin_pct
FROM sales
GROUP BY CUBE (channel, region, category)
