SELECT reporter_id,
    CASE
        WHEN NOT name_ok THEN 'bad_name'
        WHEN kind NOT IN ('gauge', 'counter', 'histogram', 'timer', 'meter') THEN 'unknown_kind'
        WHEN kind = 'gauge' AND (value_type IS NULL OR value_type = 'null' OR value_text IS NULL)
            THEN 'null_gauge'
        WHEN kind = 'gauge' THEN 'non_numeric_gauge'
        ELSE 'missing_value'
    END AS reason,
    count(*) AS rejected, count(DISTINCT raw_name) AS raw_names,
    count(DISTINCT (ts, seq)) AS reports, min(raw_name) AS example_name
FROM (SELECT DISTINCT * FROM readings)
JOIN ${normalize_names} USING (raw_name)
ANTI JOIN ${collect_registry} USING (reporter_id, seq, raw_name)
GROUP BY ALL
