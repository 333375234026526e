SELECT rule_id, reporter_id, raw_name, first(seq ORDER BY ts, seq) AS start_seq, start_ts,
    min(ts) FILTER (WHERE ts >= start_ts + to_seconds(for_seconds)) AS fired_ts, max(ts) AS end_ts,
    last(next_ts ORDER BY ts, seq) AS resolved_ts, count(*) AS samples
FROM ${watched_samples}
WHERE breaches
GROUP BY rule_id, reporter_id, raw_name, stretch, start_ts
HAVING fired_ts IS NOT NULL
