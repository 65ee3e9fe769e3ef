-- uses: tagged_rows, check_export_files
SELECT source_file, source_row, (line_offset + source_row)::BIGINT AS order_line_id, order_id,
       max(customer_id) OVER (PARTITION BY source_file, order_id) AS customer_id, order_date,
       'accounting_import' AS source, 'fulfilled' AS status, product_id, qty_cartons, unit_price, unit_cost
FROM tagged_rows
JOIN check_export_files USING (source_file)
JOIN (
    SELECT source_file,
           sum(max(source_row)::BIGINT - min(source_row) + 1) OVER (ORDER BY source_file) - max(source_row)
               AS line_offset
    FROM accounting_export
    GROUP BY source_file
) USING (source_file)
WHERE accepted AND reject_reason IS NULL
QUALIFY source_file = max(source_file) OVER (PARTITION BY order_id)
