SELECT request_id, email, ts, accepted, message, max(order_total) AS price, nullif(count(item_no), 0)::INT AS item_count
FROM (SELECT DISTINCT * FROM order_requests)
JOIN ${validate_orders} USING (request_id) LEFT JOIN ${price_orders} USING (request_id)
GROUP BY ALL
