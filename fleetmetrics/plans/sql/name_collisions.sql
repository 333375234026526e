WITH colliding AS (
    SELECT * FROM ${collect_registry}
    QUALIFY count(DISTINCT raw_name) OVER (PARTITION BY reporter_id, ts, seq, sample_name) > 1
)
SELECT reporter_id, sample_name, count(DISTINCT (ts, seq)) AS reports, min(ts) AS first_ts,
    count(DISTINCT raw_name) AS raw_names, min(raw_name) AS least_name,
    max(raw_name) AS greatest_name, count(DISTINCT metric_type) > 1 AS mixed_types
FROM colliding
GROUP BY reporter_id, sample_name
