WITH pushes AS (
    SELECT *, http_status IS NULL OR http_status >= 500 AS failed
    FROM ${scan_push_targets}
    JOIN (SELECT DISTINCT push_id, http_status FROM push_log) USING (push_id)
    WHERE url_ok
), numbered AS (
    SELECT *, lead(ts) OVER in_order AS next_ts, sum((NOT failed)::INTEGER) OVER in_order AS stretch
    FROM pushes
    WINDOW in_order AS (PARTITION BY gateway ORDER BY ts, push_id)
)
SELECT gateway, first(push_id ORDER BY ts, push_id) AS first_push_id, min(ts) AS start_ts,
    max(ts) AS end_ts, count(*) AS failed_pushes,
    count(DISTINCT (job, driver, cluster_id, instance, job_id, executor)) AS groups_hit,
    last(next_ts ORDER BY ts, push_id) AS recovered_ts
FROM numbered
WHERE failed
GROUP BY gateway, stretch
HAVING count(*) >= 3
