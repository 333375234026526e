-- Those metrics as samples. is_last marks the samples of each listener's last event.
WITH metrics AS (
    SELECT *, batches_total = count(*) OVER (PARTITION BY origin, reporter_id, app_id) AS is_last
    FROM ${running_metrics_by_origin}
), listed AS (
    SELECT origin, app_id, reporter_id, ts, seq, is_last, unnest([
        ('batches_total', 'counter', 'Total number of batches.', batches_total::DOUBLE),
        ('completed_non_empty_jobs', 'counter', 'Total number of non-zero jobs.',
            completed_non_empty_jobs),
        ('input_rows_total', 'counter', 'Total number of input events.', input_rows_total),
        ('num_input_rows_for_job', 'gauge', 'Input rows fetched per job', num_input_rows_for_job),
        ('input_rows_per_second', 'gauge', 'Input rows fetched per second', input_rows_per_second),
        ('processed_rows_per_second', 'gauge', 'Rows processed per second',
            processed_rows_per_second),
        ('query_duration_ms', 'gauge', 'Total duration.', query_duration_ms),
        ('query_duration_get_batch_ms', 'gauge', 'Duration to get batch in ms.',
            query_duration_get_batch_ms),
        ('query_duration_get_offset_ms', 'gauge', 'Duration to get offset in ms.',
            query_duration_get_offset_ms)
    ]) AS metric
    FROM metrics
)
SELECT * EXCLUDE (metric), 'spark_structured_streaming_' || metric[1] AS sample_name,
    metric[2] AS metric_type, metric[3] AS help_text, metric[4] AS sample_value
FROM listed
