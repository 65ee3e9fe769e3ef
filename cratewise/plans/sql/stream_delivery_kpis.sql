SELECT route, timezone('UTC', dispatched_at)::DATE - days_back::INT AS window_start,
       count(*) AS delivery_count, count(delivered_at - planned_eta) AS timed_count,
       count(*) FILTER (delivered_at > planned_eta + INTERVAL 2 HOUR) AS late_count,
       count(*) FILTER (temp_excursion) AS breach_count,
       (round(breach_count * 1000 / delivery_count)::INT * 0.1)::DECIMAL(4, 1) AS breach_pct
FROM (SELECT *, unnest(range(7)) AS days_back FROM deliveries WHERE dispatched_at IS NOT NULL)
GROUP BY route, window_start
