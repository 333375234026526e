WITH restarted AS (
    SELECT reporter_id FROM progress
    GROUP BY reporter_id, query_id
    HAVING count(DISTINCT run_id) > 1
), gauges AS (
    SELECT reporter_id, max(ts) AS ts,
        max(num_input_rows)::DOUBLE AS batch_maxrows,
        avg((num_input_rows = 0)::INTEGER) AS batch_empty_share,
        avg(duration_ms['queryPlanning']) AS batch_planning_ms,
        (reporter_id IN (FROM restarted))::DOUBLE AS query_restarted
    FROM ${distinct_events}
    GROUP BY reporter_id
)
SELECT reporter_id, ts, sample_name, 'gauge' AS metric_type, sample_value
FROM gauges UNPIVOT (sample_value FOR sample_name IN (
    batch_maxrows, batch_empty_share, batch_planning_ms, query_restarted))
