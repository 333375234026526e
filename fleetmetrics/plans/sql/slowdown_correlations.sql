WITH latencies AS (
    SELECT app_id, time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start, max(trigger_ms) AS latency
    FROM ${distinct_events} JOIN reporters USING (reporter_id)
    WHERE trigger_ms IS NOT NULL
    GROUP BY ALL
), peaks AS (
    SELECT app_id, time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start, sample_name,
        max(sample_value) AS peak
    FROM ${collect_registry} JOIN reporters USING (reporter_id)
    WHERE metric_type = 'gauge' AND isfinite(sample_value)
    GROUP BY ALL
), pairs AS (
    SELECT *, peak - min(peak) OVER (PARTITION BY app_id, sample_name) AS excess
    FROM peaks JOIN latencies USING (app_id, minute_start)
)
SELECT app_id, sample_name, count(*) AS paired_minutes,
    round(corr(excess, latency), 9) AS correlation
FROM pairs
GROUP BY app_id, sample_name
HAVING count(*) >= 5 AND min(peak) < max(peak) AND min(latency) < max(latency)
