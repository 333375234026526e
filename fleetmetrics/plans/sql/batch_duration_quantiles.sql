WITH durations AS (
    SELECT query_id, count(*) AS n, list(trigger_ms ORDER BY trigger_ms) AS ranked
    FROM ${distinct_events}
    WHERE num_input_rows > 0 AND trigger_ms IS NOT NULL
    GROUP BY query_id
)
SELECT query_id, n AS batches,
    ranked[ceil(0.5 * n)::BIGINT] AS p50_ms, ranked[ceil(0.75 * n)::BIGINT] AS p75_ms,
    ranked[ceil(0.95 * n)::BIGINT] AS p95_ms, ranked[ceil(0.98 * n)::BIGINT] AS p98_ms,
    ranked[ceil(0.99 * n)::BIGINT] AS p99_ms, ranked[ceil(0.999 * n)::BIGINT] AS p999_ms,
    ranked[n] AS max_ms
FROM durations
