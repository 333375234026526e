WITH samples AS (
    SELECT gateway, job, driver, cluster_id, instance, job_id, executor, family, metric_type,
        help_text, sample_name, label_text, sample_value, push_id, ts, line_no
    FROM ${scan_push_targets} JOIN ${scan_push_bodies} USING (push_id)
    WHERE accepted
), versions AS (
    SELECT push_id, family, ts, lead(ts) OVER (
        PARTITION BY gateway, job, driver, cluster_id, instance, job_id, executor, family
        ORDER BY ts, push_id) AS replaced_ts
    FROM samples
    GROUP BY gateway, job, driver, cluster_id, instance, job_id, executor, family, push_id, ts
), scrapes AS (
    SELECT to_timestamp(15 * unnest(generate_series(
        floor(epoch(min(ts)) / 15)::BIGINT, floor(epoch(max(ts)) / 15)::BIGINT))) AS scraped_at
    FROM push_log
), counted AS (
    SELECT push_id, family, replaced_ts, count(scraped_at) AS scrapes
    FROM versions
    LEFT JOIN scrapes ON ts <= scraped_at AND scraped_at < coalesce(replaced_ts, 'infinity')
    GROUP BY ALL
)
SELECT samples.*, replaced_ts, scrapes FROM samples JOIN counted USING (push_id, family)
