-- Recipes viewed by each session, in order.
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
SELECT session_id, list(recipe_id ORDER BY event_timestamp, event_id, recipe_id) AS path,
       CAST(count(*) AS INTEGER) AS views, CAST(count(DISTINCT recipe_id) AS INTEGER) AS distinct_recipes
FROM events WHERE event_type = 'view_recipe' AND recipe_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY session_id
