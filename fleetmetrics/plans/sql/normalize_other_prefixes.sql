WITH marked AS (
    SELECT *, regexp_matches(raw_name, '^(application|app-|local-)') AS prefixed,
        string_split(raw_name, '.') AS parts
    FROM readings
), executors AS (
    SELECT reporter_id, first(parts[2] ORDER BY ts, seq, raw_name) AS executor
    FROM marked
    WHERE kind = 'gauge' AND prefixed AND len(parts) > 1
    GROUP BY reporter_id
), named AS (
    SELECT DISTINCT reporter_id, raw_name, prefixed AND len(parts) < 3 AS too_short,
        lower(regexp_replace(
            if(prefixed AND len(parts) > 2, array_to_string(parts[3:], '.'), raw_name),
            '[^a-zA-Z0-9:_]', '_', 'g')) AS metric_name
    FROM marked
)
SELECT reporter_id, raw_name, named.metric_name,
    NOT too_short AND regexp_matches(named.metric_name, '^[a-z_:]') AS name_ok,
    named.metric_name != usual.metric_name AS changed, executor
FROM named
JOIN ${normalize_names} AS usual USING (raw_name)
LEFT JOIN executors USING (reporter_id)
