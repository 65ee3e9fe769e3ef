-- uses: sales
SELECT c.channel, count(product_name) AS line_count, count(DISTINCT product_name) AS name_count,
       string_agg(DISTINCT product_name, ', ' ORDER BY product_name) AS product_names
FROM (SELECT DISTINCT channel FROM customers) c
LEFT JOIN sales s ON s.channel = c.channel AND product_name ILIKE '%orange%'
GROUP BY ALL
