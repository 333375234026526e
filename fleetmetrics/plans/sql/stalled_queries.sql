WITH numbered AS (
    SELECT *, sum((num_input_rows > 0)::INTEGER) OVER run AS stretch,
        lag(ts) OVER run AS previous_ts, lead(ts) OVER run AS next_ts
    FROM ${distinct_events}
    WINDOW run AS (PARTITION BY reporter_id, query_id, run_id ORDER BY ts, seq)
)
SELECT reporter_id, query_id, run_id, first(seq ORDER BY ts, seq) AS start_seq, min(ts) AS start_ts,
    max(ts) AS end_ts, count(*) AS empty_triggers,
    first(previous_ts ORDER BY ts, seq) AS last_input_ts,
    last(next_ts ORDER BY ts, seq) AS resumed_ts
FROM numbered
WHERE num_input_rows <= 0
GROUP BY reporter_id, query_id, run_id, stretch
HAVING end_ts >= start_ts + INTERVAL 60 SECOND
