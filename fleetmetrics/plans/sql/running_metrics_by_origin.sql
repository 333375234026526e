-- The nine listener metrics after every event, for typed events, JSON lines and event logs.
WITH events AS (
    SELECT 'typed' AS origin, * EXCLUDE (duration_ms),
        duration_ms['triggerExecution'] AS trigger_ms, duration_ms['getBatch'] AS get_batch_ms,
        duration_ms['getOffset'] AS get_offset_ms
    FROM progress
    UNION ALL BY NAME
    SELECT 'lines' AS origin, * FROM ${scan_progress_lines} WHERE valid
    UNION ALL BY NAME
    SELECT 'event_log' AS origin, *, line_no AS seq FROM ${scan_event_log_progress}
), numbered AS (
    SELECT e.*, coalesce(query_stats, true) AS stats,
        row_number() OVER (PARTITION BY origin, reporter_id, e.app_id ORDER BY ts, seq) AS place
    FROM events AS e LEFT JOIN reporters USING (reporter_id)
)
SELECT origin, app_id, reporter_id, ts, seq,
    place AS batches_total,
    count(*) FILTER (WHERE stats AND num_input_rows > 0) OVER so_far AS completed_non_empty_jobs,
    if(stats, sum(num_input_rows) OVER so_far, 0)::BIGINT AS input_rows_total,
    if(stats, num_input_rows, 0)::DOUBLE AS num_input_rows_for_job,
    if(stats, input_rows_per_second, 0) AS input_rows_per_second,
    if(stats, processed_rows_per_second, 0) AS processed_rows_per_second,
    if(stats, coalesce(last_value(trigger_ms IGNORE NULLS) OVER so_far, 0), 0)::DOUBLE
        AS query_duration_ms,
    if(stats, coalesce(last_value(get_batch_ms IGNORE NULLS) OVER so_far, 0), 0)::DOUBLE
        AS query_duration_get_batch_ms,
    if(stats, coalesce(last_value(get_offset_ms IGNORE NULLS) OVER so_far, 0), 0)::DOUBLE
        AS query_duration_get_offset_ms
FROM numbered
WINDOW so_far AS (PARTITION BY origin, reporter_id, app_id ORDER BY place)
