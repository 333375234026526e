WITH split AS (
    SELECT DISTINCT push_id, ts, url, http_status, string_split(url, '/') AS parts FROM push_log
), checked AS (
    SELECT *,
        [parts[i] FOR i IN range(7, len(parts) + 1, 2)] AS names,
        regexp_full_match(url, 'http://[^/]+/metrics/job/[^/]+(/[^/]+/[^/]+)*')
            AND len(list_distinct(names)) = len(names)
            AND NOT contains(regexp_replace(url, '%[0-9a-fA-F]{2}', '', 'g'), '%') AS url_ok
    FROM split
), decoded AS (
    SELECT *, [url_decode(replace(part, '+', ' ')) FOR part IN if(url_ok, parts, NULL)] AS texts
    FROM checked
)
SELECT push_id, ts, url_ok,
    url_ok AND coalesce(http_status BETWEEN 200 AND 299, false) AS accepted,
    if(url_ok, parts[3], NULL) AS gateway,
    texts[6] AS job,
    texts[6 + 2 * list_position(names, 'driver')] AS driver,
    texts[6 + 2 * list_position(names, 'cluster_id')] AS cluster_id,
    texts[6 + 2 * list_position(names, 'instance')] AS instance,
    texts[6 + 2 * list_position(names, 'job_id')] AS job_id,
    texts[6 + 2 * list_position(names, 'executor')] AS executor
FROM decoded
