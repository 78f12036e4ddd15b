-- Active survey rows per customer.
SELECT customer_id, count(*) AS food_pref_count FROM customer_survey WHERE is_active GROUP BY 1
