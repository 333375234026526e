WITH events AS (
    SELECT p.*, coalesce(query_stats, true) AS stats, (ts, seq) AS position,
        to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS load_hour,
        row_number() OVER (PARTITION BY reporter_id ORDER BY load_hour, ts, seq) AS place
    FROM progress AS p LEFT JOIN reporters USING (reporter_id)
)
SELECT reporter_id, ts, seq, load_hour, url,
    url IS NOT NULL AND NOT EXISTS (
        FROM gateway_outages AS o
        WHERE o.gateway = l.gateway AND down_from <= received_at
            AND (down_to IS NULL OR received_at < down_to)
    ) AS delivered,
    place AS batches_total,
    count(*) FILTER (WHERE stats AND num_input_rows > 0) OVER so_far AS completed_non_empty_jobs,
    if(stats, sum(num_input_rows) OVER so_far, 0)::BIGINT AS input_rows_total,
    if(stats, arg_max(num_input_rows, position) OVER so_far, 0)::DOUBLE AS num_input_rows_for_job,
    if(stats, arg_max(input_rows_per_second, position) OVER so_far, 0) AS input_rows_per_second,
    if(stats, arg_max(processed_rows_per_second, position) OVER so_far, 0)
        AS processed_rows_per_second,
    if(stats, coalesce(arg_max(duration_ms['triggerExecution'], position) OVER so_far, 0), 0)::DOUBLE
        AS query_duration_ms,
    if(stats, coalesce(arg_max(duration_ms['getBatch'], position) OVER so_far, 0), 0)::DOUBLE
        AS query_duration_get_batch_ms,
    if(stats, coalesce(arg_max(duration_ms['getOffset'], position) OVER so_far, 0), 0)::DOUBLE
        AS query_duration_get_offset_ms
FROM events JOIN ${reporter_labels} AS l USING (reporter_id)
WINDOW so_far AS (PARTITION BY reporter_id ORDER BY place)
