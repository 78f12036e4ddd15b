-- Per session: first and last time, counts, and searches per view.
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
SELECT session_id, min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts, count(*) AS events,
       CAST(count(*) FILTER (WHERE event_type = 'search') AS BIGINT) AS searches,
       CAST(count(*) FILTER (WHERE event_type = 'view_recipe') AS BIGINT) AS views,
       CASE WHEN count(*) FILTER (WHERE event_type = 'view_recipe') = 0 THEN NULL
            ELSE CAST(floor(count(*) FILTER (WHERE event_type = 'search') / count(*) FILTER (WHERE event_type = 'view_recipe') + 0.5) AS BIGINT) END AS searches_per_view
FROM events GROUP BY session_id
