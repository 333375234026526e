WITH slow AS (
    SELECT app_id, reporter_id AS listener_id, seq AS event_seq, ts AS event_ts, query_id,
        trigger_ms
    FROM ${distinct_events} JOIN reporters USING (reporter_id)
    WHERE trigger_ms >= 10000
), tight AS (
    SELECT app_id, reporter_id AS sink_id, seq AS report_seq, ts AS report_ts, raw_name,
        sample_value AS heap_usage
    FROM ${collect_registry} JOIN reporters USING (reporter_id)
    WHERE sample_name = 'jvm_heap_usage' AND quantile IS NULL AND isfinite(sample_value)
        AND sample_value >= 0.9
)
SELECT * FROM slow JOIN tight USING (app_id)
WHERE epoch_us(report_ts) - epoch_us(event_ts) BETWEEN 0 AND trigger_ms::HUGEINT * 1000
