WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, ts) - to_minutes(unnest(range(5))) AS window_start
    FROM ${distinct_events}
)
SELECT cluster_id, window_start, count(*) AS event_count, sum(num_input_rows)::BIGINT AS input_rows,
    input_rows / 300 AS rows_per_second, max(trigger_ms) AS max_trigger_ms
FROM windowed JOIN ${reporter_labels} USING (reporter_id)
GROUP BY cluster_id, window_start
