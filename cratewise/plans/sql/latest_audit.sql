SELECT (row_number() OVER (ORDER BY asked_at DESC, id DESC))::INT AS rank,
       id, asked_at, question, model, generated_sql, error, details
FROM query_audit
QUALIFY rank <= 10
