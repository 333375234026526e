SELECT reporter_id, completed_non_empty_jobs FROM ${progress_metrics}
