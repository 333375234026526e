SELECT reporter_id, place AS line_no, * EXCLUDE (origin, reporter_id, place)
FROM ${parsed_progress_documents}
WHERE origin = 'driver_log'
