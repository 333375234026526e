-- Each distinct event-log line with its JSON document, if it has one, and the event's type.
SELECT app_id, line_no, if(json_valid(line_text), line_text, NULL) AS doc,
    doc ->> '$.Event' AS event_type
FROM (SELECT DISTINCT * FROM event_log_lines)
