WITH histories AS (
    SELECT *, list(sample_value) OVER (
        PARTITION BY reporter_id, raw_name ORDER BY ts, seq
        ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) AS history
    FROM ${export_gauges}
    WHERE isfinite(sample_value)
), centred AS (
    SELECT *, list_sort(history)[8] AS baseline FROM histories WHERE len(history) = 15
)
SELECT reporter_id, ts, seq, raw_name, sample_name, sample_value, baseline,
    list_sort([abs(earlier - baseline) FOR earlier IN history])[8] AS spread,
    (sample_value - baseline) / spread AS score
FROM centred
WHERE spread > 0 AND abs(sample_value - baseline) > 8 * spread
