WITH heaps AS (
    SELECT app_id, ts, seq, sample_value
    FROM ${collect_registry}
    JOIN ${executor_labels} USING (reporter_id)
    JOIN reporters USING (reporter_id)
    WHERE sample_name = 'jvm_heap_used' AND quantile IS NULL AND isfinite(sample_value)
        AND executor = 'driver'
)
SELECT e.reporter_id, e.ts, e.seq, query_id, trigger_ms, h.ts AS heap_ts, sample_value AS heap_used
FROM ${distinct_events} AS e
LEFT JOIN reporters AS r USING (reporter_id)
LEFT JOIN heaps AS h ON h.app_id = r.app_id AND h.ts BETWEEN e.ts - INTERVAL 60 SECOND AND e.ts
QUALIFY row_number() OVER (
    PARTITION BY e.reporter_id, e.seq ORDER BY h.ts DESC, h.seq DESC, sample_value DESC) = 1
