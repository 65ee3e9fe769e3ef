-- uses: sales
SELECT order_date, channel, category, count(*) AS line_count, sum(qty_cartons)::BIGINT AS cartons,
       sum(revenue) AS revenue, sum(margin) AS margin
FROM sales
GROUP BY ALL
