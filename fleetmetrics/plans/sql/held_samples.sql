SELECT gateway, job, driver, cluster_id, instance, job_id, executor, family, metric_type, help_text,
    sample_name, label_text, sample_value, push_id, ts, line_no
FROM ${scan_push_targets} JOIN ${scan_push_bodies} USING (push_id)
WHERE accepted
QUALIFY rank() OVER (
    PARTITION BY gateway, job, driver, cluster_id, instance, job_id, executor, family
    ORDER BY ts DESC, push_id DESC) = 1
