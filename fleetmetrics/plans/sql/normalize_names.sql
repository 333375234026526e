SELECT * FROM ${exported_names} SEMI JOIN readings USING (raw_name)
