SELECT * EXCLUDE (origin, app_id) FROM ${running_metrics_by_origin} WHERE origin = 'typed'
