WITH failures AS (
    SELECT model, asked_at,
           asked_at > lag(asked_at) OVER (PARTITION BY model ORDER BY asked_at) + INTERVAL 30 MINUTE AS opens
    FROM query_audit
    WHERE error IS NOT NULL
)
SELECT model, min(asked_at) AS started_at, max(asked_at) AS ended_at, count(*) AS failure_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY model ORDER BY asked_at) AS episode FROM failures)
GROUP BY model, episode
