-- Searches per term, and how many of them led to a recipe view.
WITH parsed AS (
    SELECT event_id, session_id, event_timestamp, try_cast(event_details AS JSON) AS j
    FROM website_activity
),
readable AS (
    SELECT *, json_extract_string(j, '$.event') AS event_type
    FROM parsed
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR'
),
searches AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           nullif(trim(regexp_replace(lower(CASE WHEN json_type(j, '$.query') = 'VARCHAR'
                                                 THEN json_extract_string(j, '$.query') END), '\s+', ' ', 'g')), '') AS term
    FROM readable WHERE event_type = 'search'
),
led AS (
    SELECT DISTINCT s.session_id, s.event_timestamp, 1 AS led
    FROM (SELECT session_id, event_timestamp FROM readable WHERE event_type = 'view_recipe') v
    ASOF JOIN (SELECT DISTINCT session_id, event_timestamp FROM searches) s
      ON v.session_id = s.session_id AND v.event_timestamp > s.event_timestamp
)
SELECT term, count(*) AS searches, count(DISTINCT s.session_id) AS sessions, count(led) AS led_to_view
FROM searches s
LEFT JOIN led l ON l.session_id = s.session_id AND l.event_timestamp = s.event_timestamp
WHERE term IS NOT NULL
GROUP BY 1
