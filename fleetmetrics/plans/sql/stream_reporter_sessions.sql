WITH reports AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY reporter_id ORDER BY ts, seq) + INTERVAL 30 SECOND
        AS after_silence
    FROM (SELECT DISTINCT reporter_id, ts, seq FROM readings)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE after_silence)
        OVER (PARTITION BY reporter_id ORDER BY ts, seq) AS session_no
    FROM reports
)
SELECT reporter_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS reports
FROM numbered
GROUP BY reporter_id, session_no
