-- Each typed progress event once, with the duration of its whole batch.
SELECT DISTINCT ON (reporter_id, seq) *, duration_ms['triggerExecution'] AS trigger_ms FROM progress
