-- uses: tagged_rows
SELECT source_file, source_row, order_id, customer_id, order_date, product_id, qty_cartons,
       unit_price, unit_cost, reject_reason
FROM tagged_rows
