-- uses: tagged_rows
SELECT source_file, count(*) AS rows_in,
       count(*) FILTER (regexp_full_match(raw_order_date, '\d{4}-\d\d-\d\d')) AS iso_dates,
       count(*) FILTER (regexp_full_match(raw_order_date, '\d\d/\d\d/\d{4}')) AS slash_dates,
       rows_in - iso_dates - slash_dates AS other_dates,
       rows_in - count(order_date) AS unparsed_dates, rows_in - count(product_id) AS unmatched_rows,
       unmatched_rows / rows_in AS unmatched_rate,
       count(reject_reason) AS quarantined, rows_in - quarantined AS clean_rows,
       count(DISTINCT order_id) FILTER (reject_reason IS NULL) AS order_count,
       count(DISTINCT order_id) - order_count AS lost_orders
FROM tagged_rows
GROUP BY source_file
