WITH timed AS (
    SELECT *, sum(trigger_ms) OVER (PARTITION BY query_id) AS all_ms
    FROM ${distinct_events}
    WHERE trigger_ms IS NOT NULL
), phases AS (
    SELECT query_id, all_ms, unnest(map_keys(duration_ms)) AS phase,
        unnest(map_values(duration_ms)) AS ms
    FROM timed
)
SELECT query_id, phase, count(*) AS event_count, sum(ms)::BIGINT AS total_ms, max(ms) AS max_ms,
    total_ms / nullif(all_ms, 0) AS time_share
FROM phases
WHERE phase != 'triggerExecution' AND ms IS NOT NULL
GROUP BY query_id, phase, all_ms
