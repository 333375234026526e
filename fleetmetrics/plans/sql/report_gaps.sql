SELECT reporter_id, lag(ts) OVER (PARTITION BY reporter_id ORDER BY ts) AS gap_start, ts AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
    round(gap_seconds / 10)::BIGINT - 1 AS missed_reports
FROM (SELECT DISTINCT reporter_id, ts FROM readings)
QUALIFY gap_end > gap_start + INTERVAL 15 SECOND
