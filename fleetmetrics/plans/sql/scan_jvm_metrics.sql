WITH events AS ${logged_events},
completions AS (
    SELECT app_id,
        try_cast(
            regexp_extract((info -> '$."Stage ID"')::VARCHAR, '^-?\d+$') AS BIGINT
        ) AS stage_id,
        try_cast(
            regexp_extract((info -> '$."Stage Attempt ID"')::VARCHAR, '^-?\d+$') AS BIGINT
        ) AS stage_attempt,
        max(try_cast(
            regexp_extract((info -> '$."Completion Time"')::VARCHAR, '^-?\d+$') AS BIGINT
        )) AS ms
    FROM (SELECT *, doc -> '$."Stage Info"' AS info FROM events)
    WHERE event_type = 'SparkListenerStageCompleted'
    GROUP BY ALL
), members AS (
    SELECT app_id, line_no,
        if(json_type(doc, '$."Executor ID"') = 'VARCHAR', doc ->> 'Executor ID', NULL) AS executor,
        try_cast(regexp_extract((doc -> '$."Stage ID"')::VARCHAR, '^-?\d+$') AS BIGINT) AS stage_id,
        try_cast(
            regexp_extract((doc -> '$."Stage Attempt ID"')::VARCHAR, '^-?\d+$') AS BIGINT
        ) AS stage_attempt,
        unnest(json_keys(doc, '$."Executor Metrics"')) AS raw_name,
        try_cast(unnest(doc -> '$."Executor Metrics".*')::VARCHAR AS DOUBLE) AS sample_value
    FROM events
    WHERE event_type = 'SparkListenerStageExecutorMetrics'
)
SELECT app_id, line_no, executor, stage_id, stage_attempt, epoch_ms(ms) AT TIME ZONE 'UTC' AS ts,
    raw_name,
    lower(regexp_replace(
        regexp_replace(raw_name, '^application[^.]*\.[^.]*\.', ''), '[^a-zA-Z0-9:_]', '_', 'g'
    )) AS sample_name,
    sample_value
FROM members LEFT JOIN completions USING (app_id, stage_id, stage_attempt)
WHERE sample_value IS NOT NULL
