SELECT email, window_start, count(*) AS failures, min(ts) AS first_at, max(ts) AS last_at
FROM (
    SELECT DISTINCT seq, ts, lower(email) AS email,
           time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM order_events WHERE credential_error IS NOT NULL
)
GROUP BY email, window_start
HAVING failures >= 5
