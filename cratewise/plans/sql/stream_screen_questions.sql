-- uses: generate_sql, screen_sql
SELECT run_id, asked_at, model, g.statement, coalesce(g.error, s.verdict) AS verdict
FROM distinct_runs JOIN generate_sql g USING (run_id) LEFT JOIN screen_sql s USING (run_id)
