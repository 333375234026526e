WITH instruments AS (
    SELECT reporter_id, max(ts) AS last_ts, last(seq ORDER BY ts, seq) AS last_seq, raw_name, kind,
        sum(amount) AS increments, count(*) AS n,
        list(amount::DOUBLE ORDER BY amount) FILTER (WHERE kind IN ('histogram', 'timer')) AS ranked
    FROM (SELECT DISTINCT * FROM observations)
    WHERE kind IN ('counter', 'meter', 'histogram', 'timer')
    GROUP BY reporter_id, raw_name, kind
)
SELECT reporter_id, last_ts AS ts, last_seq AS seq, raw_name, kind,
    if(ranked IS NULL, increments, n)::BIGINT AS metric_count,
    ranked[ceil(0.5 * n)::BIGINT] AS p50, ranked[ceil(0.75 * n)::BIGINT] AS p75,
    ranked[ceil(0.95 * n)::BIGINT] AS p95, ranked[ceil(0.98 * n)::BIGINT] AS p98,
    ranked[ceil(0.99 * n)::BIGINT] AS p99, ranked[ceil(0.999 * n)::BIGINT] AS p999
FROM instruments
