SELECT rule_id, reporter_id, raw_name,
    CASE
        WHEN NOT breaches THEN 'ok'
        WHEN ts >= start_ts + to_seconds(for_seconds) THEN 'firing'
        ELSE 'pending'
    END AS alert_state,
    start_ts AS since_ts, ts AS last_ts, sample_value AS latest_value
FROM ${watched_samples}
WHERE next_ts IS NULL
