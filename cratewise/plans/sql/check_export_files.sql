-- uses: tagged_rows, export_order_headers
SELECT *, rows_without_order + rows_without_money + rows_outside_calendar + conflicting_orders
          + orders_without_customer + name_collisions = 0 AS accepted
FROM (
    SELECT source_file,
           count(*) FILTER (clean AND order_id IS NULL) AS rows_without_order,
           count(*) FILTER (clean AND (unit_price IS NULL OR unit_cost IS NULL)) AS rows_without_money,
           count(*) FILTER (clean AND year(order_date) NOT IN (2024, 2025)) AS rows_outside_calendar,
           (SELECT count(*) FROM export_order_headers h WHERE h.source_file = r.source_file AND NOT consistent)
               AS conflicting_orders,
           count(DISTINCT order_id) FILTER (clean) - count(DISTINCT order_id) FILTER (clean AND known)
               AS orders_without_customer,
           (SELECT count(*) FROM catalogue_names WHERE product_count > 1) AS name_collisions
    FROM (
        SELECT *, reject_reason IS NULL AS clean, customer_id IN (SELECT customer_id FROM customers) AS known
        FROM tagged_rows
    ) r
    GROUP BY source_file
)
