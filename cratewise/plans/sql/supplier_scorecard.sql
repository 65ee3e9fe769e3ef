-- uses: sales, stored_days
SELECT supplier_id, supplier_name, coalesce(listed, 0) AS product_count,
       coalesce(revenue, 0) AS revenue, coalesce(margin, 0) AS margin, coalesce(paid, 0) AS storage_cost,
       coalesce(breached, 0) AS breached_revenue, coalesce(late, 0) AS late_revenue
FROM suppliers
LEFT JOIN (SELECT supplier_id, count(*) AS listed FROM products GROUP BY ALL) USING (supplier_id)
LEFT JOIN (SELECT supplier_id, sum(daily_cost) AS paid FROM stored_days GROUP BY ALL) USING (supplier_id)
LEFT JOIN (
    SELECT supplier_id, sum(revenue) AS revenue, sum(margin) AS margin,
           sum(revenue) FILTER (order_id IN (SELECT order_id FROM deliveries WHERE temp_excursion)) AS breached,
           sum(revenue) FILTER (
               order_id IN (SELECT order_id FROM deliveries WHERE delivered_at > planned_eta + INTERVAL 2 HOUR)
           ) AS late
    FROM sales
    GROUP BY supplier_id
) USING (supplier_id)
