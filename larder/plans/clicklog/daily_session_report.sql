-- Per day: sessions started, mean length, mean searches per view, and the top recipe's name.
WITH parsed AS (
    SELECT event_id, session_id, event_timestamp, try_cast(event_details AS JSON) AS j FROM website_activity
),
events AS (
    SELECT DISTINCT event_id, session_id, event_timestamp,
           CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.event') END AS event_type,
           CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.recipe_id') END AS recipe_id
    FROM parsed
),
sessions AS (
    SELECT session_id, min(event_timestamp) AS f, max(event_timestamp) AS l,
           CASE WHEN count(*) FILTER (WHERE event_type = 'view_recipe') = 0 THEN NULL
                ELSE floor(count(*) FILTER (WHERE event_type = 'search') / count(*) FILTER (WHERE event_type = 'view_recipe') + 0.5) END AS spv
    FROM events GROUP BY session_id
),
top AS (
    SELECT event_day, recipe_id FROM (
        SELECT CAST(event_timestamp AS DATE) AS event_day, recipe_id,
               row_number() OVER (PARTITION BY CAST(event_timestamp AS DATE) ORDER BY count(*) DESC, recipe_id) AS rn
        FROM events WHERE recipe_id IS NOT NULL GROUP BY 1, 2)
    WHERE rn = 1
)
SELECT CAST(s.f AS DATE) AS event_day,
       count(s.session_id) AS total_sessions,
       CAST(floor(avg(date_diff('second', date_trunc('second', s.f), date_trunc('second', s.l))) + 0.5) AS BIGINT) AS average_session_length,
       avg(s.spv) AS avg_search_per_recipe_per_day,
       max(r.recipe_name) AS days_top_recipe
FROM sessions s
JOIN top t ON t.event_day = CAST(s.f AS DATE)
JOIN recipe r ON r.recipe_id = t.recipe_id
GROUP BY 1
ORDER BY 1 DESC
