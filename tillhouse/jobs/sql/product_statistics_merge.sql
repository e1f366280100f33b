SELECT product_id, product_name AS name,
       sum(if(final.status = 'COMPLETE', quantity, 0))::BIGINT AS sold,
       sum(if(final.status = 'COMPLETE', 0, quantity))::BIGINT AS waiting,
       max(CASE WHEN final.status = 'COMPLETE' AND shop_orders.status <> 'COMPLETE' THEN 3
                WHEN created_at >= '2025-06-01' THEN 2
                ELSE 1 END) AS last_load
FROM order_lines JOIN products USING (product_id) JOIN shop_orders USING (order_id)
JOIN ${fulfil_orders} AS final USING (order_id)
GROUP BY product_id, product_name
