WITH finite AS (
    SELECT DISTINCT * FROM jvm_samples WHERE isfinite(sample_value)
), points AS (
    SELECT reporter_id, label_text, ts, s.sample_value AS spent, c.sample_value AS runs,
        lag(s.sample_value) OVER series AS spent_before,
        lag(c.sample_value) OVER series AS runs_before
    FROM finite AS s JOIN finite AS c USING (reporter_id, label_text, ts, seq)
    WHERE s.sample_name = 'jvm_gc_collection_seconds_sum'
        AND c.sample_name = 'jvm_gc_collection_seconds_count'
    WINDOW series AS (PARTITION BY reporter_id, label_text ORDER BY ts, seq)
)
SELECT reporter_id, label_text,
    sum(if(spent < spent_before, spent, spent - spent_before)) AS gc_seconds,
    sum(if(runs < runs_before, runs, runs - runs_before)) AS collections,
    (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS elapsed_seconds,
    gc_seconds / nullif(elapsed_seconds, 0) AS overhead,
    gc_seconds / nullif(collections, 0) AS mean_pause_seconds
FROM points
GROUP BY reporter_id, label_text
HAVING count(*) > 1
