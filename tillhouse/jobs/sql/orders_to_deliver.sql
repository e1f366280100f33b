SELECT order_id AS id, email FROM shop_orders WHERE status = 'CREATED'
