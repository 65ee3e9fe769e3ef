SELECT model, element ->> '$' AS column_name, count(DISTINCT id) AS question_count,
       min(asked_at) AS first_asked, max(asked_at) AS last_asked
FROM (
    SELECT id, model, asked_at, unnest(json_extract(document, '$.columns[*]')) AS element
    FROM (SELECT *, CASE WHEN json_valid(details) THEN details END AS document FROM query_audit)
    WHERE (document ->> '$.kind') = 'sql' AND json_type(document, '$.columns') = 'ARRAY'
)
WHERE json_type(element) = 'VARCHAR'
GROUP BY ALL
