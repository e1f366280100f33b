SELECT order_id, lower(email) AS email, row_number() OVER (PARTITION BY lower(email) ORDER BY order_id) AS order_no,
       price, status, strftime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS timestamp, coalesce(items, []) AS products
FROM shop_orders
LEFT JOIN (
    SELECT order_id, list({categories: categories, name: name, price: price,
           quantity: quantity} ORDER BY line_id) AS items
    FROM order_lines JOIN ${product_cards} USING (product_id)
    GROUP BY order_id
) USING (order_id)
