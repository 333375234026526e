-- The exported name of every raw name in any table.
SELECT raw_name,
    lower(regexp_replace(
        regexp_replace(raw_name, '^application[^.]*\.[^.]*\.', ''), '[^a-zA-Z0-9:_]', '_', 'g'
    )) AS metric_name,
    regexp_matches(metric_name, '^[a-z_:]')
        AND NOT (starts_with(raw_name, 'application') AND len(string_split(raw_name, '.')) < 3)
        AS name_ok
FROM (
    SELECT raw_name FROM readings
    UNION SELECT raw_name FROM observations
    UNION SELECT raw_name FROM ${scan_registry}
)
