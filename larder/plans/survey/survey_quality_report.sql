-- One-row summary of problems in the survey answers.
SELECT (SELECT count(*) FROM customer_survey) AS rows,
       (SELECT count(*) FROM customer_survey) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_survey)) AS repeated_rows,
       (SELECT count(*) FROM customer_survey) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, tag_id FROM customer_survey)) AS repeated_tags,
       (SELECT count(*) FROM customer_survey WHERE tag_id NOT IN (SELECT tag_id FROM recipe_tags)) AS unknown_tag_rows,
       (SELECT count(*) FROM customer_survey WHERE customer_id NOT IN (SELECT customer_id FROM customer_data)) AS unknown_customer_rows,
       (SELECT count(*) FROM customer_survey WHERE is_active IS NULL) AS null_active_rows,
       (SELECT count(*) FROM customer_data WHERE customer_id NOT IN (SELECT customer_id FROM customer_survey)) AS customers_without_answers
