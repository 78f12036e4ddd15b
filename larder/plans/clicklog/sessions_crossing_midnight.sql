-- Sessions per start day, how many end on a later day, longest length in seconds.
WITH parsed AS (
    SELECT event_id, session_id, event_timestamp, event_details, try_cast(event_details AS JSON) AS j
    FROM website_activity
),
events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp, CAST(event_timestamp AS DATE) AS event_day,
           json_extract_string(j, '$.event') AS event_type, json_extract_string(j, '$.recipe_id') AS recipe_id
    FROM parsed
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR'
)
, s AS (SELECT session_id, min(event_timestamp) AS f, max(event_timestamp) AS l FROM events WHERE session_id IS NOT NULL GROUP BY 1)
SELECT CAST(f AS DATE) AS event_day, count(*) AS sessions,
       CAST(count(*) FILTER (WHERE CAST(l AS DATE) > CAST(f AS DATE)) AS BIGINT) AS crossing,
       max(date_diff('second', date_trunc('second', f), date_trunc('second', l))) AS longest_seconds
FROM s GROUP BY 1
