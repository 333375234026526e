WITH last_dumps AS (
    SELECT reporter_id, ts, seq,
        time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS period_end,
        first(split_part(raw_name, '.', 2) ORDER BY raw_name)
            FILTER (WHERE kind = 'gauge' AND raw_name LIKE 'application%.%') AS executor
    FROM ${scan_registry}
    GROUP BY reporter_id, ts, seq
    QUALIFY row_number() OVER (PARTITION BY reporter_id, period_end ORDER BY ts DESC, seq DESC) = 1
)
SELECT reporter_id, period_end, seq,
    url || coalesce(
        '/executor/' || url_encode(executor).replace('~', '%7E').replace('%2A', '*'), ''
    ) AS url,
    family, metric_type, sample_name, quantile, sample_value
FROM last_dumps
JOIN ${registry_samples_by_origin} USING (reporter_id, ts, seq)
JOIN ${reporter_labels} USING (reporter_id)
WHERE origin = 'dump' AND is_reported
