SELECT product_name AS name,
       sum(if(status = 'COMPLETE', quantity, 0))::BIGINT AS sold,
       sum(if(status = 'COMPLETE', 0, quantity))::BIGINT AS waiting
FROM order_lines JOIN shop_orders USING (order_id) JOIN products USING (product_id)
GROUP BY product_name
