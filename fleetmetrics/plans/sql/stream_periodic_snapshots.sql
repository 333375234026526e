SELECT reporter_id, raw_name,
    time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS period_end,
    * EXCLUDE (reporter_id, raw_name, received_at)
FROM readings
WHERE received_at <= ts + INTERVAL 2 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY reporter_id, raw_name, period_end ORDER BY ts DESC, seq DESC) = 1
