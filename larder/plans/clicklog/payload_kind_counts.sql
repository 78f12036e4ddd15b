-- Every distinct raw payload with its row count.
SELECT event_details, count(*) AS rows FROM website_activity GROUP BY event_details
