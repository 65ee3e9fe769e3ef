-- uses: sales
SELECT category, month_start, count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_estimate, count(DISTINCT product_id) AS product_estimate
FROM sales
GROUP BY ROLLUP (category, month_start)
