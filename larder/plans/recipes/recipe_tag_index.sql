-- Distinct (recipe, tag) pairs from the JSON tag lists.
WITH idx AS (
    SELECT DISTINCT recipe_id, tag, recipe_name FROM (
        SELECT recipe_id, recipe_name, trim(replace(t, '"', '')) AS tag
        FROM (SELECT recipe_id, recipe_name, unnest(CAST(try_cast(tag_list AS JSON) AS VARCHAR[])) AS t
              FROM recipe WHERE json_type(try_cast(tag_list AS JSON)) = 'ARRAY'))
    WHERE tag IS NOT NULL AND tag <> ''
)
SELECT recipe_id, tag, recipe_name FROM idx
