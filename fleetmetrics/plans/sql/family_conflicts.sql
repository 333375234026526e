WITH per_group AS (
    SELECT gateway, family, arg_min(metric_type, line_no) AS metric_type,
        arg_min(coalesce(help_text, ''), line_no) AS help_text
    FROM ${held_samples}
    GROUP BY gateway, job, driver, cluster_id, instance, job_id, executor, family
), declarations AS (
    SELECT *, count(*) AS holders FROM per_group GROUP BY ALL
)
SELECT gateway, family, sum(holders)::BIGINT AS group_count,
    count(DISTINCT metric_type) AS metric_types,
    count(DISTINCT help_text) AS help_texts,
    first(metric_type ORDER BY holders DESC, metric_type, help_text) AS usual_type,
    first(help_text ORDER BY holders DESC, metric_type, help_text) AS usual_help,
    group_count - max(holders) AS deviating_groups
FROM declarations
GROUP BY gateway, family
HAVING count(*) > 1
