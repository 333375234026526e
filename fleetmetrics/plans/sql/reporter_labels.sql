-- Every reporter, known or not, with its label defaults and its address without an executor.
WITH labelled AS (
    SELECT reporter_id, gateway, 'spark-push-gateway' AS job,
        coalesce(driver, 'undefined') AS driver, coalesce(cluster_id, 'undefined') AS cluster_id,
        coalesce(instance, 'undefined') AS instance, job_id
    FROM reporters FULL JOIN (
        SELECT reporter_id FROM readings
        UNION SELECT reporter_id FROM progress
        UNION SELECT reporter_id FROM observations
        UNION SELECT reporter_id FROM registry_dumps
        UNION SELECT reporter_id FROM jvm_samples
        UNION SELECT reporter_id FROM progress_lines
    ) USING (reporter_id)
)
SELECT *,
    'http://' || gateway || '/metrics/job/' || job || concat(
        '/driver/' || url_encode(driver), '/cluster_id/' || url_encode(cluster_id),
        '/instance/' || url_encode(instance), '/job_id/' || url_encode(job_id)
    ).replace('~', '%7E').replace('%2A', '*') AS url
FROM labelled
