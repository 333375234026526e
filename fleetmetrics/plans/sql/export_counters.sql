SELECT * FROM ${collect_registry}
SEMI JOIN (FROM readings WHERE kind = 'counter') USING (reporter_id, seq, raw_name)
