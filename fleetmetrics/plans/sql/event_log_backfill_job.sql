SELECT app_id, seq AS line_no, ts, NULL::VARCHAR AS executor, sample_name AS raw_name, sample_name,
    metric_type, sample_value
FROM ${running_samples_by_origin}
WHERE origin = 'event_log'
UNION ALL
SELECT app_id, line_no, ts, executor, raw_name, sample_name, 'gauge', sample_value
FROM ${scan_jvm_metrics}
