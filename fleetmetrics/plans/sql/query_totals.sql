WITH events AS (
    SELECT *, row_number() OVER (
        PARTITION BY query_id, batch_id, num_input_rows > 0
        ORDER BY ts DESC, seq DESC, reporter_id DESC) = 1 AND num_input_rows > 0 AS is_final
    FROM ${distinct_events}
)
SELECT query_id,
    last(query_name ORDER BY ts, seq, reporter_id) FILTER (WHERE query_name IS NOT NULL)
        AS query_name,
    count(DISTINCT run_id) AS runs, count(DISTINCT reporter_id) AS listeners,
    count(*) AS event_count, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) FILTER (WHERE is_final) AS batches,
    sum(if(is_final, num_input_rows, 0))::BIGINT AS input_rows,
    sum(if(NOT is_final AND num_input_rows > 0, num_input_rows, 0))::BIGINT AS replayed_rows
FROM events
GROUP BY query_id
