WITH targets AS ${scan_push_targets},
held AS (SELECT push_id, count(*) AS lines FROM ${held_samples} GROUP BY push_id)
SELECT gateway, job, driver, cluster_id, instance, job_id, executor,
    max(ts) AS last_push_ts,
    ((SELECT epoch_us(max(ts)) FROM targets) - epoch_us(max(ts))) / 1e6 AS idle_seconds,
    count(*) AS pushes,
    coalesce(sum(lines), 0)::BIGINT AS held_samples
FROM targets LEFT JOIN held USING (push_id)
WHERE accepted
GROUP BY gateway, job, driver, cluster_id, instance, job_id, executor
HAVING max(ts) < (SELECT max(ts) FROM targets) - INTERVAL 5 MINUTE
