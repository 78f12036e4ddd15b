-- Per day, the recipe id in the most events of any kind.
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
SELECT event_day, recipe_id, total_views FROM (
    SELECT event_day, recipe_id, count(*) AS total_views,
           row_number() OVER (PARTITION BY event_day ORDER BY count(*) DESC, recipe_id) AS rn
    FROM events WHERE recipe_id IS NOT NULL GROUP BY event_day, recipe_id)
WHERE rn = 1
