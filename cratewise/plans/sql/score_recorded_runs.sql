-- uses: distinct_runs
SELECT model, date_trunc('month', timezone('UTC', asked_at))::DATE AS month_start, eval_case, count(*) AS runs,
       count(*) FILTER (
           regexp_full_match(shown_rows[1][1], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
           AND abs(try_cast(shown_rows[1][1] AS DOUBLE) - expected) <= 0.01::DOUBLE
       ) AS passed,
       (round(passed * 1000 / runs)::INT * 0.1)::DECIMAL(4, 1) AS pass_pct
FROM distinct_runs
WHERE eval_case IS NOT NULL
GROUP BY model, month_start, ROLLUP (eval_case)
