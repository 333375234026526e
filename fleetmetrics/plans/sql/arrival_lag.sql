WITH reports AS (
    SELECT reporter_id, ts, seq, min(received_at) AS arrival FROM readings GROUP BY ALL
), lags AS (
    SELECT *, (epoch_us(arrival) - epoch_us(ts)) / 1e6 AS lag_seconds,
        min(arrival) OVER (PARTITION BY reporter_id ORDER BY ts DESC, seq DESC) < arrival
            AS overtaken
    FROM reports
)
SELECT cluster_id, count(*) AS reports,
    list(lag_seconds ORDER BY lag_seconds)[ceil(0.5 * count(*))::BIGINT] AS p50_seconds,
    list(lag_seconds ORDER BY lag_seconds)[ceil(0.99 * count(*))::BIGINT] AS p99_seconds,
    max(lag_seconds) AS max_seconds, count(*) FILTER (WHERE lag_seconds < 0) AS early_reports,
    count(*) FILTER (WHERE overtaken) AS overtaken_reports
FROM lags JOIN ${reporter_labels} USING (reporter_id)
GROUP BY cluster_id
