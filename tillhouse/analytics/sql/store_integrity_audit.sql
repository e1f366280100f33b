SELECT 'line_product' AS check_name, count(*) AS checked, count(*) - count(product_name) AS failed
FROM order_lines LEFT JOIN products USING (product_id)
UNION ALL SELECT 'line_order', count(*), count(*) - count(status)
    FROM order_lines LEFT JOIN shop_orders USING (order_id)
UNION ALL SELECT 'link_product', count(*), count(*) - count(product_name)
    FROM product_categories LEFT JOIN products USING (product_id)
UNION ALL SELECT 'link_category', count(*), count(*) - count(category_name)
    FROM product_categories LEFT JOIN categories USING (category_id)
UNION ALL SELECT 'escrow_order', count(*), count(*) - count(status) FROM escrows LEFT JOIN shop_orders USING (order_id)
UNION ALL SELECT 'role_user', count(*), count(*) - count(email) FROM user_roles LEFT JOIN shop_users USING (user_id)
UNION ALL SELECT 'product_name', count(*), count(*) - count(DISTINCT lower(product_name)) FROM products
UNION ALL SELECT 'category_name', count(*), count(*) - count(DISTINCT lower(category_name)) FROM categories
UNION ALL SELECT 'user_email', count(*), count(*) - count(DISTINCT lower(email)) FROM shop_users
UNION ALL SELECT 'link_pair', count(*), count(*) - count(DISTINCT (product_id, category_id)) FROM product_categories
UNION ALL SELECT 'order_status', count(*), count(*) FILTER (status NOT IN ('CREATED', 'PENDING', 'COMPLETE'))
    FROM shop_orders
UNION ALL SELECT 'line_quantity', count(*), count(*) FILTER (quantity < 1) FROM order_lines
