SELECT reporter_id, input_rows_total FROM ${progress_metrics}
