-- Per day of visit start: visits, mean visit length in whole seconds, mean events per visit.
WITH parsed AS (
    SELECT event_id, session_id, event_timestamp, try_cast(event_details AS JSON) AS j FROM website_activity
),
events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           json_extract_string(j, '$.event') AS event_type, json_extract_string(j, '$.recipe_id') AS recipe_id
    FROM parsed WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR'
),
t AS (
    SELECT session_id, event_timestamp, lag(event_timestamp) OVER (PARTITION BY session_id ORDER BY event_timestamp) AS prev
    FROM events WHERE session_id IS NOT NULL
),
v AS (
    SELECT session_id, event_timestamp,
           sum(CASE WHEN prev IS NULL OR event_timestamp - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY session_id ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS visit_no
    FROM t
),
visits AS (
    SELECT session_id, visit_no, min(event_timestamp) AS s, max(event_timestamp) AS e, count(*) AS n FROM v GROUP BY 1, 2
)
SELECT CAST(s AS DATE) AS event_day, count(*) AS visits,
       CAST(floor(avg(date_diff('second', date_trunc('second', s), date_trunc('second', e))) + 0.5) AS BIGINT) AS average_visit_seconds,
       avg(n) AS events_per_visit
FROM visits GROUP BY 1
