SELECT source, region, count(*) AS order_count, count(*) FILTER (status = 'cancelled') AS cancelled_count,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM order_headers LEFT JOIN customers USING (customer_id)
GROUP BY ALL
