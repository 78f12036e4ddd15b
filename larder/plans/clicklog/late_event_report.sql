-- How late events arrive, per event day, with arrival order = ascending event id.
WITH ev AS (SELECT event_id, min(event_timestamp) AS ts FROM website_activity GROUP BY 1),
l AS (SELECT ts, max(ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM ev),
x AS (SELECT ts, coalesce(greatest(date_diff('microsecond', ts, prior) // 1000000, 0), 0) AS lateness FROM l)
SELECT CAST(ts AS DATE) AS event_day, count(*) AS events,
       CAST(count(*) FILTER (WHERE lateness > 3600) AS BIGINT) AS late_1h,
       CAST(count(*) FILTER (WHERE lateness > 86400) AS BIGINT) AS late_1d,
       max(lateness) AS max_lateness_seconds
FROM x GROUP BY 1
