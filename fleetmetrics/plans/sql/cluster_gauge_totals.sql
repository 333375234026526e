WITH candidates AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, ts) + to_minutes(unnest(range(6))) AS at_ts
    FROM ${collect_registry}
    WHERE metric_type = 'gauge' AND isfinite(sample_value)
), live AS (
    SELECT * FROM candidates
    WHERE ts > at_ts - INTERVAL 5 MINUTE AND ts <= at_ts
    QUALIFY row_number() OVER (
        PARTITION BY reporter_id, raw_name, at_ts ORDER BY ts DESC, seq DESC) = 1
)
SELECT cluster_id, sample_name, at_ts, count(*) AS series_count, fsum(sample_value) AS total_value,
    max(sample_value) AS max_value
FROM live JOIN ${reporter_labels} USING (reporter_id)
GROUP BY ALL
