-- Every JSON progress document, from lines and from text logs, as an event or as invalid.
WITH log_lines AS (
    SELECT *,
        max(line_no) FILTER (
            WHERE regexp_matches(line_text, '^\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}\]')
        ) OVER (PARTITION BY reporter_id ORDER BY line_no) AS first_line
    FROM (SELECT DISTINCT * FROM driver_log_lines)
), documents AS (
    SELECT 'lines' AS origin, reporter_id, seq AS place, 1 AS line_count, line_text AS raw
    FROM progress_lines
    UNION ALL
    SELECT 'driver_log', reporter_id, first_line, count(*),
        regexp_extract(
            string_agg(line_text, chr(10) ORDER BY line_no),
            '(?s)Streaming query made progress: (.*)', 1)
    FROM log_lines
    WHERE first_line IS NOT NULL
    GROUP BY reporter_id, first_line
    HAVING contains(arg_min(line_text, line_no), 'Streaming query made progress: ')
), parsed AS (
    -- DuckDB also accepts trailing commas, NaN and Infinity, which are not JSON.
    SELECT *,
        CASE WHEN json_valid(raw) AND NOT regexp_matches(
            regexp_replace(raw, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]|NaN|Infinity')
        THEN raw END AS doc
    FROM documents
), typed AS (
    SELECT origin, reporter_id, place, line_count, {
        ts: try_cast(regexp_extract(
            doc ->> '$.timestamp', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z$'
        ) AS TIMESTAMPTZ),
        query_id: if(json_type(doc, '$.id') = 'VARCHAR', doc ->> '$.id', NULL),
        run_id: if(json_type(doc, '$.runId') = 'VARCHAR', doc ->> '$.runId', NULL),
        query_name: if(json_type(doc, '$.name') = 'VARCHAR', doc ->> '$.name', NULL),
        batch_id: try_cast(regexp_extract((doc -> '$.batchId')::VARCHAR, '^-?\d+$') AS BIGINT),
        num_input_rows: try_cast(
            regexp_extract((doc -> '$.numInputRows')::VARCHAR, '^-?\d+$') AS BIGINT
        ),
        input_rows_per_second:
            coalesce(try_cast((doc -> '$.inputRowsPerSecond')::VARCHAR AS DOUBLE), 'NaN'),
        processed_rows_per_second:
            coalesce(try_cast((doc -> '$.processedRowsPerSecond')::VARCHAR AS DOUBLE), 'NaN'),
        trigger_ms: try_cast(
            regexp_extract((doc -> '$.durationMs.triggerExecution')::VARCHAR, '^-?\d+$') AS BIGINT
        ),
        get_batch_ms: try_cast(
            regexp_extract((doc -> '$.durationMs.getBatch')::VARCHAR, '^-?\d+$') AS BIGINT
        ),
        get_offset_ms: try_cast(
            regexp_extract((doc -> '$.durationMs.getOffset')::VARCHAR, '^-?\d+$') AS BIGINT
        )
    } AS found
    FROM parsed
), checked AS (
    SELECT *,
        found.ts IS NOT NULL AND found.query_id IS NOT NULL AND found.run_id IS NOT NULL
            AND coalesce(found.num_input_rows >= 0, false) AS valid,
        if(valid, found, NULL) AS kept
    FROM typed
)
SELECT origin, reporter_id, place, line_count, valid, kept.* FROM checked
