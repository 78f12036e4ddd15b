-- Words of recipe names and descriptions, weighted by how telling they are.
WITH one AS (
    SELECT recipe_id, any_value(recipe_name) AS recipe_name, any_value(description) AS description
    FROM recipe GROUP BY 1
),
words AS (
    SELECT recipe_id, lower(unnest(regexp_extract_all(coalesce(recipe_name, ''), '[\p{L}\p{Nd}]+'))) AS word, 1 AS named FROM one
    UNION ALL
    SELECT recipe_id, lower(unnest(regexp_extract_all(coalesce(description, ''), '[\p{L}\p{Nd}]+'))) AS word, 0 AS named FROM one
),
found AS (
    SELECT word, recipe_id, CAST(sum(named) AS BIGINT) AS in_name, CAST(sum(1 - named) AS BIGINT) AS in_description
    FROM words GROUP BY 1, 2
)
SELECT word, recipe_id, in_name, in_description,
       (in_name + in_description) / CAST(sum(in_name + in_description) OVER (PARTITION BY recipe_id) AS DOUBLE)
       * ln((SELECT count(DISTINCT recipe_id) FROM words) / count(*) OVER (PARTITION BY word)) AS weight
FROM found
