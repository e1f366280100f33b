WITH calls AS (
    SELECT *, coalesce(ts >= lag(ts) OVER (PARTITION BY email ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT request_id, ts, route, lower(email) AS email FROM request_log WHERE email IS NOT NULL)
)
SELECT email, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
       count(*) FILTER (route = 'search') AS searches
FROM (SELECT *, count_if(opens) OVER (PARTITION BY email ORDER BY ts) AS session_no FROM calls)
GROUP BY email, session_no
