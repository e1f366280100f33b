SELECT route, date_trunc('hour', ts) AS hour_start, count(*) AS requests,
       count(*) FILTER (email IS NULL OR token_issued_at IS NULL) AS without_token,
       count(*) FILTER (email IS NOT NULL AND ts >= token_issued_at + INTERVAL 1 HOUR) AS expired
FROM (SELECT DISTINCT * FROM request_log)
GROUP BY route, hour_start
