SELECT *, list_sort(array(
    SELECT DISTINCT ['customer', 'owner', 'courier'][role_code]
    FROM user_roles WHERE user_id = shop_users.user_id AND role_code BETWEEN 1 AND 3
)) AS roles
FROM shop_users
