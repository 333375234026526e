WITH dumps AS (
    SELECT DISTINCT reporter_id, ts, seq, if(json_valid(dump_json), dump_json, NULL) AS doc
    FROM registry_dumps
), sections AS (
    SELECT *, unnest(['gauge', 'counter', 'histogram', 'timer', 'meter']) AS kind FROM dumps
), members AS (
    SELECT reporter_id, ts, seq, kind,
        unnest(json_keys(doc, '$.' || kind || 's')) AS raw_name,
        unnest(json_extract(doc, '$.' || kind || 's') -> '$.*') AS m
    FROM sections
), scaled AS (
    SELECT *,
        CASE kind
            WHEN 'histogram' THEN 1
            WHEN 'timer' THEN CASE coalesce(m ->> '$.duration_units', 'milliseconds')
                WHEN 'seconds' THEN 1e9
                WHEN 'milliseconds' THEN 1e6
                WHEN 'microseconds' THEN 1e3
                WHEN 'nanoseconds' THEN 1
            END
        END AS factor
    FROM members
)
SELECT reporter_id, ts, seq, raw_name, kind,
    CASE
        WHEN kind != 'gauge' THEN NULL
        WHEN json_type(m, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(m, '$.value') = 'BOOLEAN' THEN 'boolean'
        WHEN json_type(m, '$.value') != 'NULL' THEN 'other'
        ELSE 'null'
    END AS value_type,
    CASE value_type
        WHEN 'number' THEN try_cast((m -> '$.value')::VARCHAR AS DOUBLE)
        WHEN 'boolean' THEN if((m ->> '$.value') = 'true', 1, 0)
    END AS gauge_value,
    if(kind = 'gauge', NULL, try_cast(
        regexp_extract((m -> '$.count')::VARCHAR, '^-?\d+$') AS BIGINT
    )) AS metric_count,
    factor * try_cast((m -> '$.p50')::VARCHAR AS DOUBLE) AS p50,
    factor * try_cast((m -> '$.p75')::VARCHAR AS DOUBLE) AS p75,
    factor * try_cast((m -> '$.p95')::VARCHAR AS DOUBLE) AS p95,
    factor * try_cast((m -> '$.p98')::VARCHAR AS DOUBLE) AS p98,
    factor * try_cast((m -> '$.p99')::VARCHAR AS DOUBLE) AS p99,
    factor * try_cast((m -> '$.p999')::VARCHAR AS DOUBLE) AS p999
FROM scaled
