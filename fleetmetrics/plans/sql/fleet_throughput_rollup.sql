SELECT ['driver', 'cluster', 'hour', 'all'][bit_count(grouping(hour_start, cluster_id, driver)) + 1]
        AS grain,
    hour_start, cluster_id, driver, count(*) AS event_count,
    count(*) FILTER (WHERE num_input_rows > 0) AS non_empty_batches,
    sum(num_input_rows)::BIGINT AS input_rows, count(DISTINCT query_id) AS queries,
    coalesce(sum(trigger_ms), 0)::BIGINT AS busy_ms
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start FROM ${distinct_events})
JOIN ${reporter_labels} USING (reporter_id)
GROUP BY ROLLUP (hour_start, cluster_id, driver)
HAVING count(*) > 0
