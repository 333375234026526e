WITH RECURSIVE alerts AS (
    SELECT a.*, app_id, instance,
        row_number() OVER (ORDER BY start_ts, reporter_id, rule_id, raw_name, start_seq) AS alert_no
    FROM ${threshold_alerts} AS a LEFT JOIN reporters USING (reporter_id)
), links AS (
    SELECT a.alert_no AS one, b.alert_no AS other
    FROM alerts AS a JOIN alerts AS b ON a.start_ts <= b.end_ts AND b.start_ts <= a.end_ts
    WHERE a.reporter_id = b.reporter_id OR a.app_id = b.app_id OR a.instance = b.instance
), reached AS (
    SELECT alert_no AS root, alert_no FROM alerts
    UNION
    SELECT root, other FROM reached JOIN links ON one = alert_no WHERE other > root
)
SELECT arg_min(rule_id, alert_no) AS rule_id, arg_min(reporter_id, alert_no) AS reporter_id,
    arg_min(raw_name, alert_no) AS raw_name, arg_min(start_seq, alert_no) AS start_seq,
    min(start_ts) AS start_ts, max(end_ts) AS end_ts, count(*) AS alerts,
    count(DISTINCT reporter_id) AS processes, count(DISTINCT app_id) AS apps
FROM alerts
JOIN (SELECT alert_no, min(root) AS incident FROM reached GROUP BY alert_no) USING (alert_no)
GROUP BY incident
