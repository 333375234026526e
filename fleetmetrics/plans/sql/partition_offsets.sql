-- The start and end offset of every topic partition in every source of every distinct event.
WITH sources AS (
    SELECT reporter_id, ts, seq, query_id, run_id, unnest(sources) AS source,
        generate_subscripts(sources, 1)::INTEGER AS source_no
    FROM ${distinct_events}
), texts AS (
    SELECT * EXCLUDE (source), unnest([false, true]) AS is_end,
        unnest([source.start_offset, source.end_offset]) AS raw
    FROM sources
), documents AS (
    SELECT * EXCLUDE (raw), if(json_valid(raw), raw, NULL) AS doc FROM texts
), topics AS (
    SELECT * EXCLUDE (doc), unnest(json_keys(doc)) AS topic, unnest(doc -> '$.*') AS members
    FROM documents
    WHERE list_distinct(json_type(doc, '$.*')) = ['OBJECT']
        AND list_has_all(['BIGINT', 'UBIGINT'], json_type(doc, '$.*.*'))
), partitions AS (
    SELECT * EXCLUDE (members), unnest(json_keys(members)) AS partition_name,
        unnest(members ->> '$.*')::BIGINT AS place
    FROM topics
)
SELECT * EXCLUDE (is_end, place), max(place) FILTER (WHERE NOT is_end) AS start_offset,
    max(place) FILTER (WHERE is_end) AS end_offset
FROM partitions
GROUP BY ALL
HAVING end_offset IS NOT NULL
