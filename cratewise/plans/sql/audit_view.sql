SELECT id, timezone('Asia/Kuala_Lumpur', asked_at) AS asked_local, model, question,
       substring(generated_sql, 1, 80) AS sql_preview, error IS NOT NULL AS failed
FROM query_audit
