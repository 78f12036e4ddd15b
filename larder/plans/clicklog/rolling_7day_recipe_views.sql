-- Views per recipe over the seven days ending each day with views.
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
, d AS (SELECT event_day, recipe_id, count(*) AS views FROM events
        WHERE event_type = 'view_recipe' AND recipe_id IS NOT NULL GROUP BY 1, 2)
SELECT a.event_day, a.recipe_id, CAST(sum(b.views) AS BIGINT) AS views_7d
FROM d a JOIN d b ON a.recipe_id = b.recipe_id AND b.event_day BETWEEN a.event_day - 6 AND a.event_day
GROUP BY 1, 2
