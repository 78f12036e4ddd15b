-- Customers, active customers and recipes per known tag.
WITH idx AS (
    SELECT DISTINCT recipe_id, tag, recipe_name FROM (
        SELECT recipe_id, recipe_name, trim(replace(t, '"', '')) AS tag
        FROM (SELECT recipe_id, recipe_name, unnest(CAST(try_cast(tag_list AS JSON) AS VARCHAR[])) AS t
              FROM recipe WHERE json_type(try_cast(tag_list AS JSON)) = 'ARRAY'))
    WHERE tag IS NOT NULL AND tag <> ''
),
ch AS (SELECT tag_id, count(DISTINCT customer_id) AS customers,
              count(DISTINCT CASE WHEN is_active THEN customer_id END) AS active_customers
       FROM customer_survey GROUP BY 1),
rc AS (SELECT tag, count(DISTINCT recipe_id) AS recipes FROM idx GROUP BY 1)
SELECT t.tag_id, trim(t.tag_property) AS tag,
       CAST(coalesce(ch.customers, 0) AS BIGINT) AS customers,
       CAST(coalesce(ch.active_customers, 0) AS BIGINT) AS active_customers,
       CAST(coalesce(rc.recipes, 0) AS BIGINT) AS recipes
FROM recipe_tags t LEFT JOIN ch ON ch.tag_id = t.tag_id LEFT JOIN rc ON rc.tag = trim(t.tag_property)
