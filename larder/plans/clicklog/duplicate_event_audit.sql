-- Event ids delivered more than once.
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
, raw AS (SELECT event_id, count(*) AS copies, count(DISTINCT coalesce(event_details, chr(1) || 'null')) AS payloads
          FROM website_activity GROUP BY 1 HAVING count(*) >= 2),
p AS (SELECT event_id, count(*) AS parsed FROM events GROUP BY 1)
SELECT r.event_id, r.copies, r.payloads, CAST(coalesce(p.parsed, 0) AS BIGINT) AS parsed
FROM raw r LEFT JOIN p ON p.event_id = r.event_id
