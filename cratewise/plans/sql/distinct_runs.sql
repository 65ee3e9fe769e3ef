SELECT *,
       CASE WHEN json_type(sql_json, '$.sql') = 'VARCHAR' THEN sql_json ->> '$.sql' END AS logged_statement,
       CASE WHEN json_type(narration_json, '$.answer') = 'VARCHAR' THEN narration_json ->> '$.answer' END
           AS logged_narration,
       if(backend = 'local', 1, 5) AS allowed_calls
FROM (
    SELECT DISTINCT ON (run_id) *,
           CASE WHEN json_valid(sql_reply) THEN sql_reply END AS sql_json,
           CASE WHEN json_valid(narration_reply) THEN narration_reply END AS narration_json
    FROM question_runs
)
