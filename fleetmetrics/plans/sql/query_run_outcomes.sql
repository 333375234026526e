WITH runs AS (
    SELECT app_id, doc ->> '$.id' AS query_id, doc ->> '$.runId' AS run_id,
        arg_min(doc, line_no) FILTER (WHERE suffix(event_type, 'StartedEvent')) AS beginning,
        arg_max(doc, line_no) FILTER (WHERE suffix(event_type, 'TerminatedEvent')) AS ending
    FROM ${logged_events}
    WHERE json_type(doc, '$.id') = 'VARCHAR' AND json_type(doc, '$.runId') = 'VARCHAR'
        AND event_type IN (
            'org.apache.spark.sql.streaming.StreamingQueryListener$QueryStartedEvent',
            'org.apache.spark.sql.streaming.StreamingQueryListener$QueryTerminatedEvent')
    GROUP BY ALL
)
SELECT app_id, query_id, run_id,
    if(json_type(beginning, '$.name') = 'VARCHAR', beginning ->> '$.name', NULL) AS query_name,
    try_cast(regexp_extract(
        beginning ->> '$.timestamp', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z$'
    ) AS TIMESTAMPTZ) AS started_ts,
    CASE
        WHEN ending IS NULL THEN 'open'
        WHEN json_type(ending, '$.exception') = 'VARCHAR' THEN 'failed'
        ELSE 'stopped'
    END AS outcome,
    if(outcome = 'failed', split_part(ending ->> '$.exception', chr(10), 1), NULL) AS error_line
FROM runs
