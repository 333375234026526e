WITH used AS (
    SELECT reporter_id, query_id, run_id, ts, seq, event_time.watermark_ts AS mark
    FROM ${distinct_events}
    WHERE epoch_us(event_time.watermark_ts) > 0
), numbered AS (
    SELECT *, (epoch_us(ts) - epoch_us(mark)) / 1e6 AS lag_seconds,
        row_number() OVER (PARTITION BY reporter_id, query_id, run_id ORDER BY ts, seq)
            - row_number() OVER (PARTITION BY reporter_id, query_id, run_id, mark ORDER BY ts, seq)
            AS stretch
    FROM used
), held AS (
    SELECT *, min(ts) OVER (PARTITION BY reporter_id, query_id, run_id, mark, stretch) AS since
    FROM numbered
)
SELECT reporter_id, query_id, run_id, count(*) AS event_count,
    last(mark ORDER BY ts, seq) AS last_watermark,
    last(lag_seconds ORDER BY ts, seq) AS last_lag_seconds, max(lag_seconds) AS max_lag_seconds,
    max(epoch_us(ts) - epoch_us(since)) / 1e6 AS longest_hold_seconds
FROM held
GROUP BY reporter_id, query_id, run_id
