SELECT order_id AS id, email, coalesce(paid, false) AS paid, paid_at
FROM shop_orders JOIN ${fulfil_orders} AS final USING (order_id)
LEFT JOIN (SELECT order_id, ts AS paid_at FROM ${event_outcomes} WHERE accepted AND event_type = 'pay') USING (order_id)
WHERE final.status = 'CREATED'
