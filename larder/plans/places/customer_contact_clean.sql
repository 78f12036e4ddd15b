-- Normalised contact data with an e-mail status.
WITH c AS (
    SELECT customer_id, trim(first_name) AS first_name, trim(last_name) AS last_name, lower(trim(email)) AS email FROM customer_data
),
n AS (SELECT email, count(*) AS holders FROM c WHERE email IS NOT NULL GROUP BY 1)
SELECT c.customer_id, c.first_name, c.last_name, c.email,
       CASE WHEN c.email IS NULL OR c.email = '' THEN 'missing'
            WHEN NOT (len(string_split(c.email, '@')) = 2 AND length(split_part(c.email, '@', 1)) > 0
                      AND length(split_part(c.email, '@', 2)) > 0 AND contains(split_part(c.email, '@', 2), '.')) THEN 'invalid'
            WHEN n.holders > 1 THEN 'shared'
            ELSE 'ok' END AS email_status
FROM c LEFT JOIN n ON n.email = c.email
