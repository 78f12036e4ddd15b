-- Views attributed to each recipe tag.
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
, tags AS (
    SELECT DISTINCT recipe_id, trim(replace(t, '"', '')) AS tag
    FROM (SELECT recipe_id, unnest(CAST(try_cast(tag_list AS JSON) AS VARCHAR[])) AS t
          FROM recipe WHERE json_type(try_cast(tag_list AS JSON)) = 'ARRAY')
    WHERE t IS NOT NULL)
SELECT g.tag, count(*) AS views, count(DISTINCT e.recipe_id) AS recipes, count(DISTINCT e.session_id) AS sessions
FROM events e JOIN tags g ON g.recipe_id = e.recipe_id AND g.tag <> ''
WHERE e.event_type = 'view_recipe' AND e.recipe_id IS NOT NULL
GROUP BY 1
