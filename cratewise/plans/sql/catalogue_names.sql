SELECT coalesce(array_to_string(list_sort(regexp_extract_all(lower(product_name), '[a-z0-9]+')), ' '), '') AS canon,
       count(*) AS product_count,
       CASE WHEN count(*) = 1 THEN min(product_id) END AS product_id,
       CASE WHEN count(*) = 1 THEN min(product_name) END AS product_name
FROM products
GROUP BY canon
