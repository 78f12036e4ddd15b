-- Sorted distinct active tag texts per customer.
SELECT customer_id, list(DISTINCT tag ORDER BY tag) AS tags, CAST(count(DISTINCT tag) AS INTEGER) AS n_tags
FROM (SELECT s.customer_id, trim(t.tag_property) AS tag FROM customer_survey s JOIN recipe_tags t ON t.tag_id = s.tag_id
      WHERE s.is_active AND t.tag_property IS NOT NULL)
GROUP BY 1
