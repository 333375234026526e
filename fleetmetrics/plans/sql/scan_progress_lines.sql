SELECT reporter_id, place AS seq, * EXCLUDE (origin, reporter_id, place, line_count)
FROM ${parsed_progress_documents}
WHERE origin = 'lines'
