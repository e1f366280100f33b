SELECT * REPLACE (lower(email) AS email), (max(created_at::DATE) OVER () - created_at::DATE)::INT AS age,
       (SELECT coalesce(sum(quantity), 0) FROM order_lines WHERE order_id = shop_orders.order_id) AS units
FROM shop_orders
