SELECT query_id, source_no, topic, partition_name, reporter_id, ts, seq,
    lag(end_offset) OVER track AS previous_end, start_offset AS next_start,
    next_start - previous_end AS gap, run_id != lag(run_id) OVER track AS after_restart
FROM ${partition_offsets}
WINDOW track AS (
    PARTITION BY query_id, source_no, topic, partition_name ORDER BY ts, seq, reporter_id)
QUALIFY next_start != previous_end
