-- uses: distinct_runs
SELECT run_id, lines[1] || chr(10) || coalesce(array_to_string(lines[2:], chr(10)), '') AS result_text,
       CASE
           WHEN narration_statuses[attempts] IS DISTINCT FROM 200 THEN 'unavailable'
           WHEN coalesce(narration_reply, '') = '' THEN 'empty_reply'
           WHEN logged_narration IS NULL THEN 'bad_reply'
           ELSE 'narrated'
       END AS outcome,
       CASE WHEN outcome = 'narrated' THEN logged_narration END AS narration
FROM (
    SELECT *,
           [
               coalesce(array_to_string([coalesce(cell, 'None') FOR cell IN cells], ' | '), '')
               FOR cells IN list_prepend(shown_columns, shown_rows)
           ] AS lines,
           least(
               allowed_calls,
               coalesce(len(narration_statuses), 0),
               list_position([coalesce(s IN (408, 429, 500, 502, 503, 504), false) FOR s IN narration_statuses], false)
           ) AS attempts
    FROM distinct_runs
    WHERE shown_columns IS NOT NULL AND shown_rows IS NOT NULL
)
