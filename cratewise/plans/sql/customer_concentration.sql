-- uses: sales
SELECT customer_id, row_number() OVER ranking AS rank, order_count, revenue, margin,
       sum(revenue) OVER ranking AS running_revenue,
       (round(sum(revenue) OVER ranking * 100000 / nullif(sum(revenue) OVER () * 100, 0))::DECIMAL(29) * 0.1)
           ::DECIMAL(30, 1) AS running_pct
FROM (
    SELECT customer_id, count(DISTINCT order_id) AS order_count, sum(revenue) AS revenue, sum(margin) AS margin
    FROM sales
    GROUP BY ALL
)
WINDOW ranking AS (ORDER BY revenue DESC, customer_id)
