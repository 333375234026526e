WITH reports AS (
    SELECT reporter_id, ts, max(sample_value) FILTER (WHERE sample_name = 'jvm_heap_used') AS used,
        max(sample_value) FILTER (WHERE sample_name = 'jvm_heap_max') AS heap_limit,
        used / heap_limit AS ratio
    FROM ${collect_registry}
    WHERE quantile IS NULL AND isfinite(sample_value)
    GROUP BY reporter_id, ts, seq
)
SELECT reporter_id, count(*) AS reports, max(used) AS peak_used, avg(ratio) AS mean_ratio,
    max(ratio) AS peak_ratio, count(*) FILTER (WHERE ratio >= 0.9) AS high_reports,
    min(ts) FILTER (WHERE ratio >= 0.9) AS first_high_ts
FROM reports
WHERE used IS NOT NULL AND heap_limit > 0
GROUP BY reporter_id
