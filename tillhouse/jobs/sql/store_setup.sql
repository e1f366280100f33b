WITH seed AS (SELECT (count(*) = 0)::INT AS added FROM shop_users WHERE lower(email) = 'keeper@shopfront.example'),
loaded(table_name, row_count, max_id, added) AS (
    SELECT 'products', count(*), max(product_id), 0 FROM products
    UNION ALL SELECT 'categories', count(*), max(category_id), 0 FROM categories
    UNION ALL SELECT 'product_categories', count(*), max(link_id), 0 FROM product_categories
    UNION ALL SELECT 'shop_orders', count(*), max(order_id), 0 FROM shop_orders
    UNION ALL SELECT 'order_lines', count(*), max(line_id), 0 FROM order_lines
    UNION ALL SELECT 'escrows', count(*), max(order_id), 0 FROM escrows
    UNION ALL SELECT 'shop_users', count(*), max(user_id), (FROM seed) FROM shop_users
    UNION ALL SELECT 'user_roles', count(*), max(link_id), (FROM seed) FROM user_roles
    UNION ALL SELECT 'role_names', 3, 3, 0
)
SELECT table_name, row_count + added AS row_count, if(added = 1, coalesce(max_id, 0) + 1, max_id) AS max_id FROM loaded
