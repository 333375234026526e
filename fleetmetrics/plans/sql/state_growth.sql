WITH operators AS (
    SELECT reporter_id, query_id, run_id, ts, seq, unnest(state_operators).num_rows_total AS total,
        generate_subscripts(state_operators, 1)::INTEGER AS operator_no
    FROM ${distinct_events}
), steps AS (
    SELECT *, total < lag(total) OVER (
        PARTITION BY reporter_id, query_id, run_id, operator_no ORDER BY ts, seq) AS shrank
    FROM operators
    WHERE total IS NOT NULL
)
SELECT reporter_id, query_id, run_id, operator_no, count(*) AS event_count,
    first(total ORDER BY ts, seq) AS first_rows, last(total ORDER BY ts, seq) AS last_rows,
    max(total) AS peak_rows, count(*) FILTER (WHERE shrank) AS shrinks,
    (last_rows - first_rows) * 6e7 / nullif(epoch_us(max(ts)) - epoch_us(min(ts)), 0)
        AS rows_per_minute,
    event_count >= 10 AND shrinks = 0 AND last_rows > first_rows AS never_evicts
FROM steps
GROUP BY reporter_id, query_id, run_id, operator_no
