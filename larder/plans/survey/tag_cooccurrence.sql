-- Customers choosing both tags of each pair of known tags.
WITH s AS (SELECT DISTINCT customer_id, s.tag_id FROM customer_survey s JOIN recipe_tags t ON t.tag_id = s.tag_id)
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(*) AS customers
FROM s a JOIN s b ON a.customer_id = b.customer_id AND a.tag_id < b.tag_id
GROUP BY 1, 2
