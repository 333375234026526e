WITH rates AS (
    SELECT app_id, reporter_id, executor,
        (last(sample_value ORDER BY ts, seq, raw_name)
            - first(sample_value ORDER BY ts, seq, raw_name))
            / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS tasks_per_second
    FROM ${collect_registry}
    JOIN ${executor_labels} USING (reporter_id)
    JOIN reporters USING (reporter_id)
    WHERE sample_name = 'executor_threadpool_completetasks' AND quantile IS NULL
        AND isfinite(sample_value) AND executor != 'driver'
    GROUP BY ALL
    HAVING min(ts) < max(ts)
)
SELECT *, median(tasks_per_second) OVER (PARTITION BY app_id) AS app_median,
    tasks_per_second < app_median / 2 AS straggler
FROM rates
QUALIFY count(*) OVER (PARTITION BY app_id) >= 3
