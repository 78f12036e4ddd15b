-- Visits within stored sessions, split at gaps over thirty minutes.
WITH parsed AS (
    SELECT event_id, session_id, event_timestamp, event_details, try_cast(event_details AS JSON) AS j
    FROM website_activity
),
events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp, CAST(event_timestamp AS DATE) AS event_day,
           json_extract_string(j, '$.event') AS event_type, json_extract_string(j, '$.recipe_id') AS recipe_id
    FROM parsed
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR'
)
, t AS (
    SELECT session_id, event_timestamp, lag(event_timestamp) OVER (PARTITION BY session_id ORDER BY event_timestamp) AS prev
    FROM events WHERE session_id IS NOT NULL),
v AS (
    SELECT session_id, event_timestamp,
           sum(CASE WHEN prev IS NULL OR event_timestamp - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY session_id ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS visit_no
    FROM t)
SELECT session_id, CAST(visit_no AS INTEGER) AS visit_no, min(event_timestamp) AS start_ts, max(event_timestamp) AS end_ts, count(*) AS events
FROM v GROUP BY 1, 2
