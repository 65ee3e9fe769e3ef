-- uses: sales, delivery_performance_view
SELECT field, value, count(*) AS row_count
FROM (
    SELECT 'product_name' AS field, product_name AS value, 'orange' AS wanted FROM sales
    UNION ALL SELECT 'brand', brand, 'ko' FROM sales
    UNION ALL SELECT 'city', city, 'port' FROM sales
    UNION ALL SELECT 'route', route, 'circuit' FROM delivery_performance_view
)
WHERE contains(lower(value), wanted)
GROUP BY ALL
