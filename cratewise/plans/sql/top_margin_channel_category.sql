SELECT (row_number() OVER (ORDER BY margin DESC, channel, category))::INT AS rank, *
FROM (
    SELECT channel, category, sum((unit_price - unit_cost)::DECIMAL(24, 2) * qty_cartons) AS margin
    FROM order_lines
    JOIN order_headers USING (order_id)
    JOIN customers USING (customer_id)
    JOIN products USING (product_id)
    GROUP BY ALL
)
QUALIFY rank <= 10
