SELECT * EXCLUDE (origin, app_id, is_last)
FROM ${running_samples_by_origin}
WHERE origin = 'typed' AND is_last
