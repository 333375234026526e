SELECT * EXCLUDE (origin, is_reported) FROM ${registry_samples_by_origin} WHERE origin = 'typed'
