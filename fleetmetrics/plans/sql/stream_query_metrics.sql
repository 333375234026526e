WITH events AS (
    SELECT e.*, coalesce(query_stats, true) AS stats, duration_ms['getBatch'] AS get_batch_ms,
        duration_ms['getOffset'] AS get_offset_ms,
        row_number() OVER (PARTITION BY reporter_id ORDER BY ts, seq) AS place
    FROM ${distinct_events} AS e LEFT JOIN reporters USING (reporter_id)
)
SELECT reporter_id, query_id, max(ts) AS ts, arg_max(seq, place) AS seq, count(*) AS batches_total,
    count(*) FILTER (WHERE stats AND num_input_rows > 0) AS completed_non_empty_jobs,
    if(stats, sum(num_input_rows), 0)::BIGINT AS input_rows_total,
    if(stats, arg_max(num_input_rows, place), 0)::DOUBLE AS num_input_rows_for_job,
    if(stats, arg_max(input_rows_per_second, place), 0) AS input_rows_per_second,
    if(stats, arg_max(processed_rows_per_second, place), 0) AS processed_rows_per_second,
    if(stats, coalesce(arg_max(trigger_ms, place), 0), 0)::DOUBLE AS query_duration_ms,
    if(stats, coalesce(arg_max(get_batch_ms, place), 0), 0)::DOUBLE AS query_duration_get_batch_ms,
    if(stats, coalesce(arg_max(get_offset_ms, place), 0), 0)::DOUBLE AS query_duration_get_offset_ms
FROM events
GROUP BY reporter_id, query_id, stats
