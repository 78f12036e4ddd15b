-- Per tag, the alphabetically first recipe name (tidied) and the number of recipes.
WITH idx AS (
    SELECT DISTINCT recipe_id, tag, recipe_name FROM (
        SELECT recipe_id, recipe_name, trim(replace(t, '"', '')) AS tag
        FROM (SELECT recipe_id, recipe_name, unnest(CAST(try_cast(tag_list AS JSON) AS VARCHAR[])) AS t
              FROM recipe WHERE json_type(try_cast(tag_list AS JSON)) = 'ARRAY'))
    WHERE tag IS NOT NULL AND tag <> ''
)
SELECT tag,
       array_to_string(list_transform(regexp_extract_all(lower(trim(min(recipe_name))), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), '') AS recipe,
       count(DISTINCT recipe_id) AS recipes
FROM idx GROUP BY tag HAVING min(recipe_name) IS NOT NULL
