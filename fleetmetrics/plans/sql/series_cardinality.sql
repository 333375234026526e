WITH families AS (
    SELECT cluster_id, family,
        count(DISTINCT (driver, instance, job_id, executor, sample_name, quantile)) AS series_count,
        count(DISTINCT reporter_id) AS reporter_count, count(DISTINCT raw_name) AS raw_names,
        count(*) AS samples
    FROM ${labelled_report}
    GROUP BY cluster_id, family
)
SELECT *, series_count / sum(series_count) OVER (PARTITION BY cluster_id) AS cluster_share
FROM families
