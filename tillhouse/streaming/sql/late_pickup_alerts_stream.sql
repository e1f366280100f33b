SELECT order_id, max(ts) FILTER (event_type = 'pay') AS paid_at, paid_at + INTERVAL 24 HOUR AS deadline,
       max(ts) FILTER (event_type = 'pick_up') AS picked_at
FROM ${event_outcomes}
WHERE accepted
GROUP BY order_id
HAVING deadline < (SELECT max(ts) FROM order_events) AND (picked_at IS NULL OR picked_at > deadline)
