WITH subjects AS (
    SELECT 'search' AS kind, unnest(range(1, 8))::VARCHAR AS subject
    UNION SELECT 'status', lower(email) FROM shop_orders
    UNION SELECT 'status', lower(email) FROM shop_users JOIN user_roles USING (user_id) WHERE role_code = 1
), listed(kind, subject, place, price, label, details) AS (
    SELECT 'search', search_no::VARCHAR, product_id, price, name, 0 FROM ${catalog_search}
    UNION ALL SELECT 'search', search_no::VARCHAR, NULL, NULL, NULL, 1 FROM ${search_categories}
    UNION ALL SELECT 'search', '7', product_id, price, product_name, 0 FROM products WHERE product_name ILIKE '%no such thing%'
    UNION ALL SELECT 'search', '7', NULL, NULL, NULL, 1 FROM categories WHERE category_id IN (
        SELECT category_id FROM product_categories JOIN products USING (product_id) WHERE product_name ILIKE '%no such thing%'
    )
    UNION ALL SELECT 'status', email, order_no, price, "timestamp", len(products) FROM ${order_history}
)
SELECT kind, subject, count(place) AS entries, coalesce(sum(price), 0)::DECIMAL(38, 2) AS total_price,
       coalesce(sum(details), 0)::BIGINT AS details, arg_min(label, place) AS first_entry, arg_max(label, place) AS last_entry
FROM subjects LEFT JOIN listed USING (kind, subject)
GROUP BY kind, subject
