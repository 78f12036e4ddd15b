-- Sessions per start day reaching each funnel stage.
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
, s AS (
    SELECT session_id, min(event_timestamp) AS f,
           bool_or(event_type = 'search') AS s1, bool_or(event_type = 'view_recipe') AS s2,
           bool_or(event_type = 'add_to_cart') AS s3, bool_or(event_type = 'checkout') AS s4
    FROM events WHERE session_id IS NOT NULL GROUP BY 1)
SELECT CAST(f AS DATE) AS event_day, count(*) AS sessions,
       CAST(count(*) FILTER (WHERE s1) AS BIGINT) AS with_search, CAST(count(*) FILTER (WHERE s2) AS BIGINT) AS with_view,
       CAST(count(*) FILTER (WHERE s3) AS BIGINT) AS with_cart, CAST(count(*) FILTER (WHERE s4) AS BIGINT) AS with_checkout
FROM s GROUP BY 1
