SELECT reporter_id, query_duration_ms, query_duration_get_batch_ms, query_duration_get_offset_ms
FROM ${progress_metrics}
