SELECT order_id, order_date, region
FROM order_headers JOIN customers USING (customer_id)
WHERE source = 'accounting_import'
