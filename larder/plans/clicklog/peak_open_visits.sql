-- Most visits open at one instant of each day; visits are sessions split at gaps over thirty minutes.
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
, t AS (
    SELECT session_id, event_timestamp, lag(event_timestamp) OVER (PARTITION BY session_id ORDER BY event_timestamp) AS prev
    FROM events WHERE session_id IS NOT NULL),
v AS (
    SELECT session_id, event_timestamp,
           sum(CASE WHEN prev IS NULL OR event_timestamp - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY session_id ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS visit_no
    FROM t),
visits AS (SELECT min(event_timestamp) AS start_ts, max(event_timestamp) AS end_ts FROM v GROUP BY session_id, visit_no),
days AS (
    SELECT start_ts, end_ts, CAST(unnest(generate_series(date_trunc('day', start_ts), end_ts, INTERVAL 1 DAY)) AS TIMESTAMP) AS midnight
    FROM visits
),
opened AS (SELECT CAST(midnight AS DATE) AS event_day, greatest(start_ts, midnight) AS ts, end_ts FROM days),
instants AS (SELECT DISTINCT event_day, ts FROM opened),
open_then AS (
    SELECT i.event_day, i.ts, count(*) AS n
    FROM instants i JOIN opened o ON o.event_day = i.event_day AND o.ts <= i.ts AND o.end_ts >= i.ts
    GROUP BY 1, 2
),
totals AS (SELECT event_day, count(*) AS visits FROM opened GROUP BY 1)
SELECT event_day, visits, n AS peak_visits, ts AS peak_ts
FROM open_then JOIN totals USING (event_day)
QUALIFY row_number() OVER (PARTITION BY event_day ORDER BY n DESC, ts) = 1
