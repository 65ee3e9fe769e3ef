-- uses: sales, delivery_performance_view
SELECT view_name, column_name, coalesce(len(found), 0)::INT AS value_count,
       coalesce(array_to_string(list_sort(found), ', '), '') AS allowed_values
FROM (
    SELECT 'v_sales_margin' AS view_name, 'category' AS column_name, list(DISTINCT category) AS found FROM sales
    UNION ALL SELECT 'v_sales_margin', 'channel', list(DISTINCT channel) FROM sales
    UNION ALL SELECT 'v_delivery_performance', 'region', list(DISTINCT region) FROM delivery_performance_view
)
WHERE value_count <= 20
