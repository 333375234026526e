SELECT cluster_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
    row_number() OVER (
        PARTITION BY cluster_id, hour_start ORDER BY trigger_ms DESC, ts, reporter_id, seq
    )::INTEGER AS place,
    reporter_id, ts, query_id, batch_id, num_input_rows, trigger_ms,
    list_sort([
        (-phase.value, phase.key) FOR phase IN map_entries(duration_ms)
        IF phase.key != 'triggerExecution' AND phase.value IS NOT NULL
    ])[1][2] AS slowest_phase
FROM ${distinct_events} JOIN ${reporter_labels} USING (reporter_id)
WHERE trigger_ms IS NOT NULL
QUALIFY place <= 10
