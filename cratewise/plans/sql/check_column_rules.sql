-- uses: tagged_rows
SELECT column_name, checked, checked - filled AS missing, filled - valid AS invalid,
       filled = valid AND (filled = checked OR column_name = 'embedding') AS passed
FROM (
    SELECT 'order_date' AS column_name, count(*) AS checked, count(raw_order_date) AS filled,
           count(order_date) AS valid FROM tagged_rows
    UNION ALL SELECT 'customer_id', count(*), count(customer_id), count(customer_id) FROM tagged_rows
    UNION ALL SELECT 'product', count(*), count(product), count(product_id) FROM tagged_rows
    UNION ALL SELECT 'qty_cartons', count(*), count(raw_qty_cartons), count(qty_cartons) FROM tagged_rows
    UNION ALL SELECT 'unit_price', count(*), count(raw_unit_price), count(unit_price) FROM tagged_rows
    UNION ALL SELECT 'unit_cost', count(*), count(raw_unit_cost), count(unit_cost) FROM tagged_rows
    UNION ALL SELECT 'order_id', count(*), count(order_id), count(order_id) FROM tagged_rows
    UNION ALL SELECT 'embedding', count(*), count(embedding),
        count(*) FILTER (len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384)
    FROM products
)
