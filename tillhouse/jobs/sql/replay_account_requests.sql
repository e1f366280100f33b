WITH outcomes AS MATERIALIZED ${account_outcomes}, opened AS (
    SELECT shop_users.*, NULL AS created_by,
           list_sort(array(SELECT DISTINCT role_code FROM user_roles WHERE user_id = shop_users.user_id)) AS role_codes
    FROM shop_users
    UNION ALL
    SELECT user_id, email, forename, surname, request_id, [if(route = 'register_customer', 1, 3)]
    FROM outcomes WHERE creates
)
SELECT user_id, email, forename, surname, role_codes, created_by
FROM opened
WHERE NOT EXISTS (
    FROM outcomes
    WHERE route = 'delete' AND lower(outcomes.email) = lower(opened.email) AND coalesce(request_id > created_by, true)
)
