SELECT reporter_id, driver, cluster_id, instance, job_id, executor,
    url || coalesce(
        '/executor/' || url_encode(executor).replace('~', '%7E').replace('%2A', '*'), ''
    ) AS url
FROM ${reporter_labels} LEFT JOIN ${executor_labels} USING (reporter_id)
WHERE reporter_id IN (SELECT reporter_id FROM reporters UNION SELECT reporter_id FROM readings)
