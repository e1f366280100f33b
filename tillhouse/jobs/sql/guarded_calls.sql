SELECT DISTINCT *, CASE
    WHEN route IN ('update', 'product_statistics', 'category_statistics') THEN 'owner'
    WHEN route IN ('search', 'order', 'status', 'pay', 'delivered') THEN 'customer'
    WHEN route IN ('orders_to_deliver', 'pick_up_order') THEN 'courier'
END AS required_role, coalesce(list_contains(token_roles, required_role), false) AS claimed
FROM request_log
WHERE required_role IS NOT NULL
