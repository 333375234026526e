SELECT reporter_id, num_input_rows_for_job, input_rows_per_second, processed_rows_per_second
FROM ${progress_metrics}
