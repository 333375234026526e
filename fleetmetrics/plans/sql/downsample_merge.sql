SELECT reporter_id, sample_name, quantile, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start,
    count(*) AS samples, min(sample_value) AS min_value, max(sample_value) AS max_value,
    avg(sample_value) AS mean_value, last(sample_value ORDER BY ts, seq, raw_name) AS latest_value
FROM ${collect_registry}
WHERE isfinite(sample_value)
GROUP BY ALL
