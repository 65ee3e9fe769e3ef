-- uses: sales, stored_days
SELECT category, coalesce(sum(sold), 0)::BIGINT AS sale_rows, coalesce(sum(held), 0)::BIGINT AS storage_rows,
       coalesce(sum(sold * held), 0)::BIGINT AS pair_rows,
       coalesce(sum(margin), 0) AS true_margin, coalesce(sum(margin * held), 0) AS paired_margin,
       coalesce(sum(cost), 0) AS true_storage_cost, coalesce(sum(cost * sold), 0) AS paired_storage_cost,
       paired_margin / nullif(true_margin, 0) AS margin_factor,
       paired_storage_cost / nullif(true_storage_cost, 0) AS storage_factor
FROM (SELECT category, product_name, count(*) AS sold, sum(margin) AS margin FROM sales GROUP BY ALL)
FULL JOIN (SELECT category, product_name, count(*) AS held, sum(daily_cost) AS cost FROM stored_days GROUP BY ALL)
    USING (category, product_name)
GROUP BY category
