WITH events AS (
    SELECT app_id, line_no, doc -> '$.progress' AS p, doc -> '$.progress.sources[*]' AS sources
    FROM ${logged_events}
    WHERE event_type = 'org.apache.spark.sql.streaming.StreamingQueryListener$QueryProgressEvent'
)
SELECT app_id, line_no,
    try_cast(regexp_extract(
        p ->> '$.timestamp', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z$'
    ) AS TIMESTAMPTZ) AS ts,
    p ->> '$.id' AS query_id,
    p ->> '$.runId' AS run_id,
    if(json_type(p, '$.name') = 'VARCHAR', p ->> '$.name', NULL) AS query_name,
    try_cast(regexp_extract((p -> '$.batchId')::VARCHAR, '^-?\d+$') AS BIGINT) AS batch_id,
    try_cast(coalesce(list_sum([
        try_cast(
            regexp_extract((s -> '$.numInputRows')::VARCHAR, '^-?\d+$') AS BIGINT
        ) FOR s IN sources
    ]), 0) AS BIGINT) AS num_input_rows,
    coalesce(list_sum([
        coalesce(try_cast((s -> '$.inputRowsPerSecond')::VARCHAR AS DOUBLE), 'NaN')
        FOR s IN sources
    ]), 0) AS input_rows_per_second,
    coalesce(list_sum([
        coalesce(try_cast((s -> '$.processedRowsPerSecond')::VARCHAR AS DOUBLE), 'NaN')
        FOR s IN sources
    ]), 0) AS processed_rows_per_second,
    try_cast(
        regexp_extract((p -> '$.durationMs.triggerExecution')::VARCHAR, '^-?\d+$') AS BIGINT
    ) AS trigger_ms,
    try_cast(
        regexp_extract((p -> '$.durationMs.getBatch')::VARCHAR, '^-?\d+$') AS BIGINT
    ) AS get_batch_ms,
    try_cast(
        regexp_extract((p -> '$.durationMs.getOffset')::VARCHAR, '^-?\d+$') AS BIGINT
    ) AS get_offset_ms
FROM events
WHERE json_type(p, '$.id') = 'VARCHAR' AND json_type(p, '$.runId') = 'VARCHAR' AND ts IS NOT NULL
    AND num_input_rows IS NOT NULL
