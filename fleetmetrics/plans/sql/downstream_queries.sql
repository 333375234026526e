WITH RECURSIVE feeds AS (
    SELECT DISTINCT writer.query_id AS feeder, reader.query_id AS fed
    FROM (SELECT DISTINCT query_id, sink_description FROM progress) AS writer
    JOIN (SELECT DISTINCT query_id, unnest(sources).description AS source FROM progress) AS reader
        ON source = 'FileStreamSource' || sink_description[9:]
    WHERE sink_description LIKE 'FileSink[_%]'
), reached (query_id, downstream_query_id, hops) USING KEY (query_id, downstream_query_id) AS (
    SELECT feeder, fed, 1 FROM feeds
    UNION ALL
    SELECT DISTINCT step.query_id, fed, step.hops + 1
    FROM reached AS step
    JOIN feeds ON feeder = step.downstream_query_id
    ANTI JOIN recurring.reached AS known
        ON known.query_id = step.query_id AND known.downstream_query_id = fed
)
SELECT * FROM reached WHERE query_id != downstream_query_id
