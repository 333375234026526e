WITH processes AS (
    SELECT reporter_id, cluster_id, min(ts) AS first_ts, max(ts) AS last_ts
    FROM readings JOIN ${reporter_labels} USING (reporter_id)
    GROUP BY ALL
), starts AS (
    SELECT *, (
        SELECT count(*) FROM processes AS other
        WHERE other.cluster_id = p.cluster_id
            AND p.first_ts BETWEEN other.first_ts AND other.last_ts) AS live
    FROM processes AS p
)
SELECT cluster_id, count(*) AS processes,
    sum(epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS process_seconds,
    max(live) AS peak_processes, first(first_ts ORDER BY live DESC, first_ts) AS peak_ts
FROM starts
GROUP BY cluster_id
