SELECT reporter_id,
    first(split_part(raw_name, '.', 2) ORDER BY ts, seq, raw_name)
        FILTER (WHERE kind = 'gauge' AND raw_name LIKE 'application%.%') AS executor
FROM readings
GROUP BY reporter_id
