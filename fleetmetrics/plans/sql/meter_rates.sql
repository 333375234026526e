WITH steps AS (
    SELECT *, lag(metric_count) OVER series AS earlier,
        epoch_us(ts) - epoch_us(lag(ts) OVER series) AS micros
    FROM (SELECT DISTINCT * FROM readings) JOIN ${normalize_names} USING (raw_name)
    WHERE kind = 'meter' AND metric_count IS NOT NULL AND name_ok
    WINDOW series AS (PARTITION BY reporter_id, raw_name ORDER BY ts, seq)
)
SELECT reporter_id, raw_name, metric_name || '_total' AS sample_name,
    time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start,
    sum(if(metric_count < earlier, metric_count, metric_count - earlier))::BIGINT AS increase,
    count(*) FILTER (WHERE metric_count < earlier) AS resets,
    increase * 1e6 / nullif(sum(micros), 0) AS per_second
FROM steps
WHERE earlier IS NOT NULL
GROUP BY reporter_id, raw_name, sample_name, minute_start
