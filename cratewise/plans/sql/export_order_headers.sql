-- uses: tagged_rows
SELECT source_file, order_id,
       first(customer_id ORDER BY source_row) FILTER (customer_id IS NOT NULL) AS customer_id,
       first(order_date ORDER BY source_row) AS order_date,
       count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT order_date) AS date_count, customer_count <= 1 AND date_count <= 1 AS consistent
FROM tagged_rows
WHERE reject_reason IS NULL AND order_id IS NOT NULL
GROUP BY source_file, order_id
