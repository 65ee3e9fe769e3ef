-- uses: delivery_performance_view
SELECT *, (round(on_time_count * 1000 / nullif(timed_count, 0))::INT * 0.1)::DECIMAL(4, 1) AS on_time_pct
FROM (
    SELECT grace_hours,
           (SELECT count(delay_hours) FROM delivery_performance_view) AS timed_count,
           (SELECT count(*) FROM delivery_performance_view
            WHERE delivered_at <= planned_eta + to_hours(grace_hours)) AS on_time_count
    FROM (SELECT unnest([0, 1, 2, 4]) AS grace_hours)
)
