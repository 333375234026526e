WITH moments AS (
    SELECT query_id, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
        n * sum(x * x) - sum(x) * sum(x) AS xx, n * sum(x * y) - sum(x) * sum(y) AS xy,
        n * sum(y * y) - sum(y) * sum(y) AS yy
    FROM (SELECT *, num_input_rows::HUGEINT AS x, trigger_ms::HUGEINT AS y FROM ${distinct_events})
    WHERE x > 0 AND y IS NOT NULL
    GROUP BY query_id
)
SELECT query_id, n AS batches, mean_y - xy / xx * mean_x AS overhead_ms, xy / xx AS ms_per_row,
    ms_per_row * xy / nullif(yy, 0) AS r_squared,
    if(xy > 0, 1000 / ms_per_row, NULL) AS max_rows_per_second
FROM moments
WHERE n >= 10 AND xx > 0
