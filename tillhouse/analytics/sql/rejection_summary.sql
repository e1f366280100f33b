SELECT ts::DATE AS day, kind, coalesce(message, 'accepted') AS reason, count(*) AS attempts,
       count(DISTINCT lower(email)) AS callers, count(*) / sum(count(*)) OVER (PARTITION BY day, kind) AS share
FROM (
    SELECT ts, email, event_type AS kind, message FROM ${event_outcomes}
    UNION ALL
    SELECT ts, email, 'order', regexp_replace(message, ' for request number \d+', '')
    FROM ${validate_orders} JOIN (SELECT DISTINCT * FROM order_requests) USING (request_id)
)
GROUP BY day, kind, reason
