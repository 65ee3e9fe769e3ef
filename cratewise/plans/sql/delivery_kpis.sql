-- uses: delivery_performance_view
SELECT CASE grouping(region, channel, route)
           WHEN 3 THEN 'region' WHEN 5 THEN 'channel' WHEN 6 THEN 'route' ELSE 'all'
       END AS dimension,
       coalesce(region, channel, route, 'all') AS value,
       count(*) AS delivery_count, count(delay_hours) AS timed_count,
       (round(sum(delay_hours) * 100 / timed_count)::BIGINT * 0.01)::DECIMAL(12, 2) AS avg_delay_hours,
       (round(sum(on_time::INT) * 1000 / timed_count)::INT * 0.1)::DECIMAL(4, 1) AS on_time_pct,
       count(*) FILTER (temp_excursion) AS breach_count,
       (round(breach_count * 1000 / nullif(delivery_count, 0))::INT * 0.1)::DECIMAL(4, 1) AS breach_pct
FROM delivery_performance_view
GROUP BY GROUPING SETS ((region), (channel), (route), ())
