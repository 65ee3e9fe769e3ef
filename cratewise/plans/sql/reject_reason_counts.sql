-- uses: tagged_rows
SELECT reject_reason, count(*) AS row_count, count(DISTINCT source_file) AS file_count
FROM tagged_rows
WHERE reject_reason IS NOT NULL
GROUP BY ALL
