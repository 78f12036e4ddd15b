-- Clean catalogue: one row per recipe with a NULL or valid tag list.
WITH one AS (SELECT DISTINCT ON (recipe_id) * FROM recipe),
ok AS (SELECT * FROM one WHERE tag_list IS NULL OR json_type(try_cast(tag_list AS JSON)) = 'ARRAY'),
tags AS (
    SELECT recipe_id, list(DISTINCT tag ORDER BY tag) AS tags FROM (
        SELECT recipe_id, trim(replace(t, '"', '')) AS tag
        FROM (SELECT recipe_id, unnest(CAST(try_cast(tag_list AS JSON) AS VARCHAR[])) AS t FROM ok WHERE tag_list IS NOT NULL))
    WHERE tag IS NOT NULL AND tag <> '' GROUP BY 1
)
SELECT o.recipe_id,
       array_to_string(list_transform(regexp_extract_all(lower(trim(o.recipe_name)), '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']'), lambda t: upper(t[1]) || t[2:]), '') AS name,
       coalesce(t.tags, []::VARCHAR[]) AS tags, o.minutes, o.n_ingredients, o.submitted
FROM ok o LEFT JOIN tags t ON t.recipe_id = o.recipe_id
