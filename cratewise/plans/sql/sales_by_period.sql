-- uses: sales
WITH periods AS (
    SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, count(DISTINCT order_id) AS order_count,
           count(*) AS line_count, sum(qty_cartons)::BIGINT AS cartons,
           sum(revenue) AS revenue, sum(margin) AS margin
    FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM sales)
    GROUP BY ALL
)
SELECT p.*,
       (round(p.margin * 100000 / nullif(p.revenue * 100, 0))::DECIMAL(29) * 0.1)::DECIMAL(30, 1) AS margin_pct,
       earlier.revenue AS revenue_year_before
FROM periods p
LEFT JOIN periods earlier ON earlier.grain = p.grain AND earlier.period_start + INTERVAL 1 YEAR = p.period_start
