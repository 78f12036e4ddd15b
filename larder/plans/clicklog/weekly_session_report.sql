-- Weekly roll-up of sessions by the Monday of their start week.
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
, s AS (
    SELECT session_id, min(event_timestamp) AS f, max(event_timestamp) AS l,
           CASE WHEN count(*) FILTER (WHERE event_type = 'view_recipe') = 0 THEN NULL
                ELSE floor(count(*) FILTER (WHERE event_type = 'search') / count(*) FILTER (WHERE event_type = 'view_recipe') + 0.5) END AS spv
    FROM events WHERE session_id IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('week', f) AS DATE) AS week_start, count(*) AS sessions,
       CAST(floor(avg(date_diff('second', date_trunc('second', f), date_trunc('second', l))) + 0.5) AS BIGINT) AS average_session_length,
       avg(spv) AS avg_searches_per_view
FROM s GROUP BY 1
