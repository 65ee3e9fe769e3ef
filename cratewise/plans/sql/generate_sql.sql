-- uses: distinct_runs
SELECT run_id, attempts, CASE WHEN sql_statuses[attempts] = 200 THEN logged_statement END AS statement,
       CASE
           WHEN sql_statuses[attempts] IS DISTINCT FROM 200 THEN 'unavailable'
           WHEN coalesce(sql_reply, '') = '' THEN 'empty_reply'
           WHEN logged_statement IS NULL THEN 'bad_reply'
       END AS error
FROM (
    SELECT *, least(
        allowed_calls,
        coalesce(len(sql_statuses), 0),
        list_position([coalesce(s IN (408, 429, 500, 502, 503, 504), false) FOR s IN sql_statuses], false)
    )::INT AS attempts
    FROM distinct_runs
)
