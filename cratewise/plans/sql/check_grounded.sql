-- uses: distinct_runs
SELECT run_id, len(figures)::INT AS figure_count, len(ungrounded)::INT AS ungrounded_count,
       ungrounded[1] AS first_ungrounded, len(ungrounded) = 0 AS grounded
FROM (
    SELECT run_id, regexp_extract_all(logged_narration, '\d[\d,]*(?:\.\d+)?') AS figures,
           list_filter(figures, lambda figure: NOT list_contains(flatten(shown_rows), replace(figure, ',', '')))
               AS ungrounded
    FROM distinct_runs
    WHERE shown_rows IS NOT NULL AND logged_narration IS NOT NULL
)
