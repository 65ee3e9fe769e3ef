-- uses: distinct_runs
SELECT model, eval_case, sum(times)::BIGINT AS runs, count(*) AS statement_count,
       first(logged_statement ORDER BY times DESC, logged_statement) AS usual_statement,
       (round(max(times) * 1000 / runs)::INT * 0.1)::DECIMAL(4, 1) AS usual_pct
FROM (
    SELECT model, eval_case, logged_statement, count(*) AS times
    FROM distinct_runs
    WHERE eval_case IS NOT NULL AND logged_statement IS NOT NULL
    GROUP BY ALL
)
GROUP BY model, eval_case
