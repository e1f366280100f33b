SELECT lower(email) AS email, count(*) AS order_count, count(*) FILTER (status <> 'COMPLETE') AS open_orders,
       sum(price) AS total_price, sum(if(paid AND NOT delivered, amount, 0))::BIGINT AS held,
       max(created_at) AS last_order_at
FROM shop_orders LEFT JOIN escrows USING (order_id)
WHERE lower(email) NOT IN (SELECT lower(email) FROM shop_users)
GROUP BY 1
