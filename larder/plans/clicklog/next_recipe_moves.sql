-- The five recipes most often viewed directly after each recipe.
WITH parsed AS (
    SELECT event_id, session_id, event_timestamp, try_cast(event_details AS JSON) AS j
    FROM website_activity
),
views AS (
    SELECT DISTINCT event_id, session_id, event_timestamp, json_extract_string(j, '$.recipe_id') AS recipe_id
    FROM parsed
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR'
      AND json_extract_string(j, '$.event') = 'view_recipe'
      AND json_extract_string(j, '$.recipe_id') IS NOT NULL AND session_id IS NOT NULL
),
steps AS (
    SELECT recipe_id,
           lead(recipe_id) OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id, recipe_id) AS next_recipe_id
    FROM views
),
moves AS (
    SELECT recipe_id, next_recipe_id, count(*) AS moves
    FROM steps WHERE next_recipe_id <> recipe_id
    GROUP BY 1, 2
)
SELECT recipe_id, CAST(rank AS INTEGER) AS rank, next_recipe_id, moves, share
FROM (SELECT *, row_number() OVER (PARTITION BY recipe_id ORDER BY moves DESC, next_recipe_id) AS rank,
             moves / CAST(sum(moves) OVER (PARTITION BY recipe_id) AS DOUBLE) AS share
      FROM moves)
WHERE rank <= 5
