SELECT * FROM ${collect_registry}
SEMI JOIN (FROM readings WHERE kind = 'gauge') USING (reporter_id, seq, raw_name)
