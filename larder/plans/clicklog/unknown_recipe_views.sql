-- Recipe ids in the click log absent from the catalogue.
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
SELECT recipe_id, count(*) AS events, min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts
FROM events WHERE recipe_id IS NOT NULL AND recipe_id NOT IN (SELECT recipe_id FROM recipe WHERE recipe_id IS NOT NULL)
GROUP BY 1
