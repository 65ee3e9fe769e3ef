-- uses: tagged_rows
SELECT customer_id, coalesce(reject_reason, 'clean') AS outcome, count(*) AS row_count, max(source_file) AS last_file
FROM tagged_rows
GROUP BY ALL
