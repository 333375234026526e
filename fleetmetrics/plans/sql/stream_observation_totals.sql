SELECT cluster_id, metric_name || if(kind = 'meter', '_total', '') AS sample_name,
    if(kind = 'meter', 'counter', 'gauge') AS metric_type, sum(amount)::BIGINT AS total,
    count(*) AS increments, max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM observations)
JOIN ${exported_names} USING (raw_name)
JOIN ${reporter_labels} USING (reporter_id)
WHERE kind IN ('counter', 'meter') AND name_ok
GROUP BY ALL
