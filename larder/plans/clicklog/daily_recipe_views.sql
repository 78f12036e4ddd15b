-- Recipe views per day and recipe, with the recipe name.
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
, names AS (SELECT recipe_id, any_value(recipe_name) AS recipe_name FROM recipe GROUP BY recipe_id)
SELECT v.event_day, v.recipe_id, v.views, v.sessions, n.recipe_name FROM (
    SELECT event_day, recipe_id, count(*) AS views, count(DISTINCT session_id) AS sessions
    FROM events WHERE event_type = 'view_recipe' AND recipe_id IS NOT NULL GROUP BY 1, 2) v
LEFT JOIN names n ON n.recipe_id = v.recipe_id
