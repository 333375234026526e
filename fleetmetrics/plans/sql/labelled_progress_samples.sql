SELECT s.*, job, driver, cluster_id, instance, job_id, NULL::VARCHAR AS executor
FROM ${progress_samples} AS s JOIN ${reporter_labels} USING (reporter_id)
