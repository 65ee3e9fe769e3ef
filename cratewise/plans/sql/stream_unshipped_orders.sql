SELECT order_id, customer_id, order_date, timezone('UTC', order_date + INTERVAL 48 HOUR) AS deadline
FROM order_headers h
WHERE status <> 'cancelled' AND NOT EXISTS (
    SELECT 1
    FROM deliveries d
    WHERE d.order_id = h.order_id
      AND timezone('UTC', dispatched_at) >= order_date
      AND timezone('UTC', dispatched_at) < order_date + INTERVAL 48 HOUR
)
