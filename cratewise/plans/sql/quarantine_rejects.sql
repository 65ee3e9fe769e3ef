-- uses: tagged_rows
SELECT source_file, source_row, order_date, customer_id, product, qty_cartons, unit_price, unit_cost, order_id,
       canon, product_id, reject_reason, raw_order_date, raw_qty_cartons
FROM tagged_rows
WHERE reject_reason IS NOT NULL
