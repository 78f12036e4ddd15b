-- Recipes added to the cart after the session's last checkout.
WITH parsed AS (
    SELECT event_id, session_id, event_timestamp, try_cast(event_details AS JSON) AS j
    FROM website_activity
),
events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           json_extract_string(j, '$.event') AS event_type, json_extract_string(j, '$.recipe_id') AS recipe_id
    FROM parsed
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR' AND session_id IS NOT NULL
)
SELECT session_id, recipe_id, count(*) AS additions, min(event_timestamp) AS first_added, max(event_timestamp) AS last_added
FROM events a
WHERE event_type = 'add_to_cart' AND recipe_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM events c WHERE c.event_type = 'checkout' AND c.session_id = a.session_id
                                           AND c.event_timestamp >= a.event_timestamp)
GROUP BY 1, 2
