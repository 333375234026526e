WITH candidates AS (
    SELECT app_id, d.*
    FROM ${parsed_progress_documents} AS d LEFT JOIN reporters USING (reporter_id)
    WHERE valid
    UNION ALL BY NAME
    SELECT 'event_log' AS origin, line_no AS place, * EXCLUDE (line_no)
    FROM ${scan_event_log_progress}
)
SELECT * EXCLUDE (reporter_id, place, line_count, valid)
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY query_id, run_id, ts
    ORDER BY list_position(['lines', 'driver_log', 'event_log'], origin), place DESC,
        reporter_id DESC, app_id DESC) = 1
