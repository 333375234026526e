WITH samples AS (
    SELECT DISTINCT reporter_id, ts, seq, metric_family AS family, metric_type, help_text,
        sample_name, label_text, sample_value, 'jvm' AS push_kind
    FROM jvm_samples
    UNION ALL
    SELECT reporter_id, ts, seq, family, metric_type, '', sample_name,
        coalesce('quantile="' || quantile || '"', ''), sample_value, 'registry'
    FROM ${registry_samples_by_origin}
    WHERE origin = 'dump' AND is_reported
), executors AS (
    SELECT reporter_id, first(split_part(raw_name, '.', 2) ORDER BY ts, seq, raw_name) AS executor
    FROM ${scan_registry}
    WHERE kind = 'gauge' AND raw_name LIKE 'application%.%'
    GROUP BY reporter_id
)
SELECT samples.*, job, driver, cluster_id, instance, job_id, executor
FROM samples JOIN ${reporter_labels} USING (reporter_id) LEFT JOIN executors USING (reporter_id)
