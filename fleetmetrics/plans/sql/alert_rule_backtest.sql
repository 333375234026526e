WITH alerts AS (
    SELECT a.*, app_id FROM ${threshold_alerts} AS a LEFT JOIN reporters USING (reporter_id)
), tickets AS (
    FROM incident_tickets WHERE confirmed
), hits AS (
    SELECT a.*, ticket_id, from_ts
    FROM alerts AS a JOIN tickets AS t
        ON if(t.reporter_id IS NULL, t.app_id = a.app_id, t.reporter_id = a.reporter_id)
        AND from_ts <= end_ts AND greatest(from_ts, fired_ts) < coalesce(to_ts, 'infinity')
), catches AS (
    SELECT rule_id, count(*) OVER (PARTITION BY ticket_id) AS catchers,
        (epoch_us(min(fired_ts)) - epoch_us(from_ts)) / 1e6 AS delay
    FROM hits GROUP BY rule_id, ticket_id, from_ts
), counts AS (
    SELECT rule_id,
        (SELECT count(*) FROM alerts WHERE rule_id = r.rule_id) AS alerts,
        (SELECT count(DISTINCT (reporter_id, raw_name, start_seq)) FROM hits WHERE rule_id = r.rule_id)
            AS true_alerts,
        (SELECT count(*) FROM catches WHERE rule_id = r.rule_id) AS tickets_caught,
        (SELECT count(*) FROM catches WHERE rule_id = r.rule_id AND catchers = 1) AS sole_catches
    FROM alert_rules AS r
)
SELECT *, true_alerts / nullif(alerts, 0) AS alert_precision,
    tickets_caught / nullif((SELECT count(*) FROM tickets), 0) AS ticket_recall,
    (SELECT avg(delay) FROM catches WHERE rule_id = counts.rule_id) AS mean_delay_seconds
FROM counts
