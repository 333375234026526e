WITH live AS (
    SELECT reporter_id, url, min(ts) AS first_ts, max(ts) AS last_ts
    FROM readings JOIN ${push_addresses} USING (reporter_id)
    GROUP BY ALL
)
SELECT one.*, count(*) AS rivals, min(other.reporter_id) AS least_rival_id
FROM live AS one JOIN live AS other
    ON one.url = other.url AND one.reporter_id != other.reporter_id
    AND one.first_ts <= other.last_ts AND other.first_ts <= one.last_ts
GROUP BY ALL
