SELECT reporter_id, sample_name, metric_type, sample_value, ts, job, driver, cluster_id, instance,
    job_id
FROM ${running_samples_by_origin} JOIN ${reporter_labels} USING (reporter_id)
WHERE origin = 'lines' AND is_last
