-- uses: import_reconciliation, reject_reason_counts, check_export_files, import_orders
WITH totals AS (
    SELECT coalesce(sum(COLUMNS('^(rows_in|.*_dates|unmatched_rows|quarantined|clean_rows)$')), 0)::BIGINT AS "\0",
           (SELECT count(*) FROM check_export_files WHERE NOT accepted) AS refused_files,
           (SELECT count(DISTINCT order_id) FROM import_orders) AS orders_loaded,
           (SELECT count(*) FROM import_orders) AS lines_loaded
    FROM import_reconciliation
), counted AS (
    SELECT event, amount, event IN ('unparsed_dates', 'unmatched_rows', 'refused_files') AS warns
    FROM (UNPIVOT totals ON COLUMNS(*) INTO NAME event VALUE amount)
)
SELECT event, '' AS detail, if(warns, 'WARNING', 'INFO') AS level, amount FROM counted WHERE amount > 0 OR NOT warns
UNION ALL
SELECT 'reject_reason', reject_reason, 'INFO', row_count FROM reject_reason_counts
UNION ALL
SELECT unnest(['start', 'done']), '', 'INFO', NULL
