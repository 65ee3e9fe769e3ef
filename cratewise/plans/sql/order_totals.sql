-- uses: sales
SELECT order_id, customer_id, order_date, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
       sum(qty_cartons)::BIGINT AS cartons, sum(revenue) AS revenue, sum(margin) AS margin,
       count(*) FILTER (unit_price < unit_cost) AS below_cost_lines
FROM sales
GROUP BY ALL
