-- uses: catalogue_names
SELECT parsed.*, product_id,
       nullif(concat(
           CASE WHEN qty_cartons IS NULL THEN 'null_qty' END,
           CASE WHEN product_id IS NULL THEN '|unmatched_product' END,
           CASE WHEN order_date IS NULL THEN '|bad_date' END
       ), '') AS reject_reason
FROM (
    SELECT source_file, source_row, order_id, customer_id, product,
           e.order_date AS raw_order_date, e.qty_cartons AS raw_qty_cartons,
           e.unit_price AS raw_unit_price, e.unit_cost AS raw_unit_cost,
           CASE
               WHEN contains(e.order_date, '0000') THEN NULL
               WHEN regexp_full_match(e.order_date, '\d{4}-\d\d-\d\d') THEN try_strptime(e.order_date, '%Y-%m-%d')
               WHEN regexp_full_match(e.order_date, '\d\d/\d\d/\d{4}') THEN try_strptime(e.order_date, '%d/%m/%Y')
               WHEN regexp_full_match(e.order_date, '[A-Za-z]+ \d\d?, \d{4}')
                   THEN try_strptime(e.order_date, '%B %d, %Y')
           END::DATE AS order_date,
           CASE WHEN regexp_full_match(e.qty_cartons, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               THEN try_cast(trunc(try_cast(e.qty_cartons AS DOUBLE)) AS INT)
           END AS qty_cartons,
           try_cast(regexp_extract(regexp_replace(e.unit_price, '[^0-9.-]', '', 'g'), '^-?(\d+\.?\d*|\.\d+)$')
               AS DECIMAL(12, 2)) AS unit_price,
           try_cast(regexp_extract(regexp_replace(e.unit_cost, '[^0-9.-]', '', 'g'), '^-?(\d+\.?\d*|\.\d+)$')
               AS DECIMAL(12, 2)) AS unit_cost,
           CASE WHEN product IS NOT NULL
               THEN coalesce(array_to_string(list_sort(regexp_extract_all(lower(product), '[a-z0-9]+')), ' '), '')
           END AS canon
    FROM accounting_export e
) parsed
LEFT JOIN catalogue_names USING (canon)
