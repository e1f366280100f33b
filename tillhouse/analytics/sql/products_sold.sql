SELECT product_id, product_name, products.price, sum(if(status = 'COMPLETE', quantity, 0))::BIGINT AS sold
FROM products LEFT JOIN (order_lines JOIN shop_orders USING (order_id)) USING (product_id)
GROUP BY ALL
