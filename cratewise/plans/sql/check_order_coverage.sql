SELECT *
FROM (
    SELECT order_id, source, status,
           (SELECT count(*) FROM order_lines l WHERE l.order_id = h.order_id) AS line_count,
           (SELECT count(*) FROM deliveries d WHERE d.order_id = h.order_id) AS delivery_count
    FROM order_headers h
)
WHERE line_count = 0 OR delivery_count <> 1
