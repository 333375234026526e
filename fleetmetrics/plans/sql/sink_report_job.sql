SELECT reporter_id, ts, seq, push_kind,
    url || coalesce(
        '/executor/' || url_encode(executor).replace('~', '%7E').replace('%2A', '*'), ''
    ) AS url,
    l.url IS NOT NULL AND NOT EXISTS (
        FROM gateway_outages AS o
        WHERE o.gateway = l.gateway AND down_from <= ts
            AND (down_to IS NULL OR ts < down_to)
    ) AS delivered,
    family, metric_type, help_text, sample_name, label_text, sample_value
FROM ${labelled_full_report} JOIN ${reporter_labels} AS l USING (reporter_id)
