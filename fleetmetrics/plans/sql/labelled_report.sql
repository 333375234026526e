SELECT s.* EXCLUDE (origin, is_reported), job, driver, cluster_id, instance, job_id, executor
FROM ${registry_samples_by_origin} AS s
JOIN ${reporter_labels} USING (reporter_id)
JOIN ${executor_labels} USING (reporter_id)
WHERE origin = 'typed' AND is_reported
