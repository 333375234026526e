WITH compared AS (
    SELECT *, isfinite(input_rows_per_second) AND isfinite(processed_rows_per_second)
        AND input_rows_per_second > processed_rows_per_second AS behind
    FROM ${distinct_events}
), numbered AS (
    SELECT *, sum((NOT behind)::INTEGER) OVER run AS stretch FROM compared
    WINDOW run AS (PARTITION BY reporter_id, query_id, run_id ORDER BY ts, seq)
)
SELECT reporter_id, query_id, run_id, first(seq ORDER BY ts, seq) AS start_seq, min(ts) AS start_ts,
    max(ts) AS end_ts, count(*) AS batches, sum(num_input_rows)::BIGINT AS input_rows,
    max(input_rows_per_second - processed_rows_per_second) AS peak_deficit
FROM numbered
WHERE behind
GROUP BY reporter_id, query_id, run_id, stretch
HAVING count(*) >= 3
