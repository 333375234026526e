WITH bodies AS (
    SELECT DISTINCT push_id, string_split(payload, chr(10))[:-2] AS lines FROM push_log
), numbered AS (
    SELECT push_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM bodies
), samples AS (
    SELECT *, regexp_extract(
        line,
        '(?s)^([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\{(.*)\})? '
            || '([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]Inf)$',
        ['name', 'labels', 'number']) AS part
    FROM numbered
), declared AS (
    SELECT s.push_id, s.line_no, s.part,
        coalesce(string_split(t.line, ' ')[3], s.part.name) AS family,
        coalesce(string_split(t.line, ' ')[4], 'untyped') AS metric_type
    FROM samples AS s
    ASOF LEFT JOIN (FROM numbered WHERE regexp_full_match(line, '# TYPE [^ ]+ [^ ]+')) AS t
        ON s.push_id = t.push_id AND s.line_no > t.line_no
    WHERE s.part.name != ''
)
SELECT push_id, line_no, family, metric_type,
    (
        SELECT arg_max(h.line[length(d.family) + 9:], h.line_no)
        FROM numbered AS h
        WHERE h.push_id = d.push_id AND h.line_no < d.line_no
            AND starts_with(h.line, '# HELP ' || d.family || ' ')
    ) AS help_text,
    part.name AS sample_name,
    regexp_replace(coalesce(part.labels, ''), ',$', '') AS label_text,
    ltrim(part.number, '+')::DOUBLE AS sample_value
FROM declared AS d
