WITH runs AS (
    SELECT query_id, run_id, min(ts) AS first_ts, max(ts) AS last_ts,
        first(reporter_id ORDER BY ts, seq, reporter_id) AS first_listener,
        last(reporter_id ORDER BY ts, seq, reporter_id) AS last_listener,
        coalesce(list(DISTINCT batch_id) FILTER (WHERE num_input_rows > 0), []) AS batch_ids,
        sum(trigger_ms) FILTER (WHERE num_input_rows > 0)
            / sum(num_input_rows) FILTER (WHERE num_input_rows > 0 AND trigger_ms IS NOT NULL)
            AS ms_per_row
    FROM ${distinct_events}
    GROUP BY query_id, run_id
)
SELECT query_id, run_id, lag(run_id) OVER in_order AS previous_run_id, first_ts AS restart_ts,
    (epoch_us(first_ts) - epoch_us(lag(last_ts) OVER in_order)) / 1e6 AS downtime_seconds,
    first_listener != lag(last_listener) OVER in_order AS new_listener,
    len(list_intersect(batch_ids, lag(batch_ids) OVER in_order)) AS replayed_batches,
    ms_per_row / nullif(lag(ms_per_row) OVER in_order, 0) AS cost_ratio
FROM runs
WINDOW in_order AS (PARTITION BY query_id ORDER BY first_ts, run_id)
QUALIFY previous_run_id IS NOT NULL
