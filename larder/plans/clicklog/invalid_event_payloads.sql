-- Click-log rows whose payload cannot be read, with the first reason that applies.
WITH parsed AS (
    SELECT event_id, session_id, event_timestamp, event_details, try_cast(event_details AS JSON) AS j
    FROM website_activity
)
SELECT event_id, session_id, event_timestamp, event_details,
       CASE WHEN event_details IS NULL THEN 'null'
            WHEN regexp_matches(event_details, '^\s*$') THEN 'empty'
            WHEN j IS NULL THEN 'invalid_json'
            WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
            ELSE 'no_event' END AS reason
FROM parsed
WHERE NOT coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR', false)
