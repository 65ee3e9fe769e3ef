-- uses: delivery_performance_view
SELECT region, (row_number() OVER (ORDER BY breach_count / delivery_count DESC, region))::INT AS rank,
       delivery_count, breach_count,
       (round(breach_count * 1000 / delivery_count)::INT * 0.1)::DECIMAL(4, 1) AS breach_pct,
       rank = 1 AS is_worst
FROM (
    SELECT region, count(*) AS delivery_count, count(*) FILTER (temp_excursion) AS breach_count
    FROM delivery_performance_view
    GROUP BY ALL
)
