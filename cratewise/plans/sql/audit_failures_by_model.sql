SELECT model, local_date, count(*) AS question_count, count(error) AS failed_count,
       (round(failed_count * 1000 / question_count)::INT * 0.1)::DECIMAL(4, 1) AS failed_pct,
       first(error ORDER BY times DESC, error) AS top_error
FROM (
    SELECT *, timezone('Asia/Kuala_Lumpur', asked_at)::DATE AS local_date,
           count(error) OVER (PARTITION BY model, local_date, error) AS times
    FROM query_audit
)
GROUP BY model, local_date
