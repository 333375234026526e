WITH used AS (
    SELECT driver, coalesce(cluster_id, 'undefined') AS cluster_id,
        coalesce(job_id, app_id) AS run_label, sample_name, quantile, ts, sample_value
    FROM ${collect_registry} JOIN reporters USING (reporter_id)
    WHERE driver IS NOT NULL AND isfinite(sample_value)
        AND (metric_type = 'gauge' OR quantile IS NOT NULL)
), runs AS (
    SELECT driver, cluster_id, run_label,
        lag(run_label) OVER (PARTITION BY driver, cluster_id ORDER BY min(ts), run_label)
            AS previous_label
    FROM used GROUP BY driver, cluster_id, run_label
), pooled AS (
    SELECT r.*, sample_name, quantile, sample_value, u.run_label = r.run_label AS own
    FROM runs AS r JOIN used AS u
        ON u.driver = r.driver AND u.cluster_id = r.cluster_id
        AND u.run_label IN (r.run_label, r.previous_label)
), shares AS (
    SELECT *,
        count(*) FILTER (own) OVER so_far / nullif(count(*) FILTER (own) OVER metric, 0)
        - count(*) FILTER (NOT own) OVER so_far / nullif(count(*) FILTER (NOT own) OVER metric, 0)
            AS difference
    FROM pooled
    WINDOW metric AS (PARTITION BY driver, cluster_id, run_label, sample_name, quantile),
        so_far AS (
            PARTITION BY driver, cluster_id, run_label, sample_name, quantile ORDER BY sample_value)
)
SELECT driver, cluster_id, run_label, previous_label, sample_name, quantile,
    count(*) FILTER (own) AS samples, median(sample_value) FILTER (own) AS median_value,
    count(*) FILTER (NOT own) AS previous_samples,
    median(sample_value) FILTER (NOT own) AS previous_median, max(abs(difference)) AS shift
FROM shares
GROUP BY ALL
HAVING samples > 0
