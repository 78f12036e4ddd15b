WITH wanted AS (
    SELECT DISTINCT s.customer_id, trim(t.tag_property) AS tag
    FROM customer_survey s JOIN recipe_tags t ON s.tag_id = t.tag_id
    WHERE s.is_active AND t.tag_property IS NOT NULL
), carried AS (
    SELECT DISTINCT recipe_id, trim(replace(item.tag, '"', '')) AS tag
    FROM (
        SELECT recipe_id, unnest(from_json(tag_list, '["VARCHAR"]')) AS tag
        FROM recipe
        WHERE json_valid(tag_list) AND json_type(tag_list) = 'ARRAY'
    ) item
    WHERE trim(replace(item.tag, '"', '')) <> ''
), sizes AS (
    SELECT recipe_id, count(*) AS recipe_tags FROM carried GROUP BY recipe_id
), shared AS (
    SELECT customer_id, recipe_id, count(*) AS overlap FROM wanted JOIN carried USING (tag) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY overlap DESC, recipe_id) AS place FROM shared
)
SELECT customer_id, recipe_id, CAST(overlap AS INTEGER) AS overlap, CAST(recipe_tags AS INTEGER) AS recipe_tags
FROM ranked JOIN sizes USING (recipe_id)
WHERE place = 1
