SELECT reporter_id, ts, seq, url,
    if(url IS NULL, NULL, row_number() OVER (PARTITION BY url ORDER BY ts, seq, reporter_id))
        AS send_order,
    CASE
        WHEN url IS NULL THEN 'no_gateway'
        WHEN EXISTS (
            FROM gateway_outages AS o
            WHERE o.gateway = reporters.gateway AND down_from <= ts
                AND (down_to IS NULL OR ts < down_to)
        ) THEN 'gateway_down'
        ELSE 'delivered'
    END AS outcome
FROM (SELECT DISTINCT reporter_id, ts, seq FROM ${collect_registry})
JOIN ${push_addresses} USING (reporter_id)
LEFT JOIN reporters USING (reporter_id)
