-- uses: distinct_runs
SELECT run_id, logged_statement AS statement,
       CASE
           WHEN contains(bare, ';') THEN 'multiple_statements'
           WHEN NOT starts_with(bare, 'select') THEN 'not_select'
           WHEN list_has_any(
               regexp_extract_all(bare, '[\pL\pN_]+'),
               ['insert', 'update', 'delete', 'drop', 'alter', 'grant', 'truncate']
           ) THEN 'banned_word'
           ELSE 'accepted'
       END AS verdict
FROM (
    SELECT *, lower(rtrim(regexp_replace(logged_statement, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ';')) AS bare
    FROM distinct_runs
    WHERE logged_statement IS NOT NULL
)
