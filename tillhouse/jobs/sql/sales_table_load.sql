SELECT line_id, date_trunc('month', created_at)::DATE AS month, order_id, lower(email) AS email, status, product_id,
       name AS product_name, categories, quantity, cards.price::DECIMAL(38, 2) * quantity AS line_amount
FROM order_lines JOIN shop_orders USING (order_id) JOIN ${product_cards} AS cards USING (product_id)
