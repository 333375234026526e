SELECT * FROM ${collect_registry}
SEMI JOIN (FROM readings WHERE kind = 'histogram') USING (reporter_id, seq, raw_name)
