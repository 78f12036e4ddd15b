-- The first hundred distinct raw payloads in code-point order, NULL last.
SELECT event_details FROM (SELECT DISTINCT event_details FROM website_activity)
ORDER BY event_details ASC NULLS LAST LIMIT 100
