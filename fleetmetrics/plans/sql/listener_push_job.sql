SELECT reporter_id, ts, seq, url,
    url IS NOT NULL AND NOT EXISTS (
        FROM gateway_outages AS o
        WHERE o.gateway = l.gateway AND down_from <= ts
            AND (down_to IS NULL OR ts < down_to)
    ) AS delivered,
    m.* EXCLUDE (origin, app_id, reporter_id, ts, seq)
FROM ${running_metrics_by_origin} AS m JOIN ${reporter_labels} AS l USING (reporter_id)
WHERE origin = 'lines'
