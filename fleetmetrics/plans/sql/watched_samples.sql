-- Every sample that a rule watches: whether it breaches, and when its stretch of breaches began.
WITH matched AS (
    SELECT rule_id, reporter_id, raw_name, for_seconds, ts, seq, sample_value,
        NOT isnan(sample_value) AND NOT isnan(threshold)
            AND if(fires_above, sample_value > threshold, sample_value < threshold) AS breaches
    FROM ${collect_registry} AS s
    JOIN ${reporter_labels} AS l USING (reporter_id)
    JOIN alert_rules AS r
        ON r.sample_name = s.sample_name AND r.quantile IS NOT DISTINCT FROM s.quantile
    WHERE r.cluster_id IS NULL OR r.cluster_id = l.cluster_id
), numbered AS (
    SELECT *, lead(ts) OVER series AS next_ts, sum((NOT breaches)::INTEGER) OVER series AS stretch
    FROM matched
    WINDOW series AS (PARTITION BY rule_id, reporter_id, raw_name ORDER BY ts, seq)
)
SELECT *, min(ts) FILTER (WHERE breaches)
    OVER (PARTITION BY rule_id, reporter_id, raw_name, stretch) AS start_ts
FROM numbered
