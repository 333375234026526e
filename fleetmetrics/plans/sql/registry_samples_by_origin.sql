-- The samples of typed and of dumped readings. is_reported marks each family's first reading.
WITH all_readings AS (
    SELECT DISTINCT 'typed' AS origin, *,
        CASE
            WHEN value_type = 'boolean' AND value_text = 'true' THEN 1
            WHEN value_type = 'boolean' AND value_text = 'false' THEN 0
            WHEN value_type = 'number' AND regexp_full_match(
                value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity')
            THEN try_cast(value_text AS DOUBLE)
        END AS gauge_value
    FROM readings
    UNION ALL BY NAME
    SELECT 'dump' AS origin, * FROM ${scan_registry}
), named AS (
    SELECT * FROM all_readings JOIN ${exported_names} USING (raw_name) WHERE name_ok
), samples AS (
    SELECT origin, reporter_id, ts, seq, raw_name, kind, metric_name AS family,
        'gauge' AS metric_type, metric_name AS sample_name, NULL::VARCHAR AS quantile,
        if(kind = 'gauge', gauge_value, metric_count) AS sample_value
    FROM named WHERE kind IN ('gauge', 'counter')
    UNION ALL
    SELECT origin, reporter_id, ts, seq, raw_name, kind, metric_name || '_total', 'counter',
        metric_name || '_total', NULL, metric_count
    FROM named WHERE kind = 'meter'
    UNION ALL
    SELECT origin, reporter_id, ts, seq, raw_name, kind, metric_name, 'summary',
        metric_name || '_count', NULL, metric_count
    FROM named WHERE kind IN ('histogram', 'timer')
    UNION ALL
    SELECT origin, reporter_id, ts, seq, raw_name, kind, metric_name, 'summary', metric_name,
        unnest(['0.5', '0.75', '0.95', '0.98', '0.99', '0.999']),
        unnest([p50, p75, p95, p98, p99, p999]) * if(kind = 'timer', 1e-9, 1)
    FROM named WHERE kind IN ('histogram', 'timer')
)
SELECT * EXCLUDE (kind),
    rank() OVER (
        PARTITION BY origin, reporter_id, ts, seq, family
        ORDER BY list_position(['gauge', 'counter', 'histogram', 'timer', 'meter'], kind), raw_name
    ) = 1 AS is_reported
FROM samples
WHERE sample_value IS NOT NULL
