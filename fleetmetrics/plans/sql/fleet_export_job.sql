WITH pushed AS (
    SELECT *, false AS from_listener FROM ${labelled_report}
    UNION ALL BY NAME
    SELECT *, sample_name AS family, true AS from_listener FROM ${labelled_progress_samples}
)
SELECT gateway, driver, cluster_id, instance, job_id, executor, family, metric_type, sample_name,
    quantile, sample_value, reporter_id, ts
FROM pushed JOIN (SELECT reporter_id, gateway FROM reporters) USING (reporter_id)
WHERE gateway IS NOT NULL
QUALIFY rank() OVER (
    PARTITION BY gateway, driver, cluster_id, instance, job_id, executor, family
    ORDER BY ts DESC, seq DESC, reporter_id DESC, from_listener DESC) = 1
