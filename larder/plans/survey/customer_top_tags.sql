-- First three tags per customer, alphabetically.
SELECT customer_id, CAST(rn AS INTEGER) AS rank, tag FROM (
    SELECT s.customer_id, trim(t.tag_property) AS tag,
           row_number() OVER (PARTITION BY s.customer_id ORDER BY trim(t.tag_property) NULLS LAST) AS rn
    FROM customer_survey s JOIN recipe_tags t ON t.tag_id = s.tag_id)
WHERE rn <= 3
