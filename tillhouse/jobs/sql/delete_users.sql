WITH request_log AS (FROM main.request_log WHERE route = 'delete')
SELECT request_id, lower(outcomes.email) AS email, accepted, message,
       min(shop_users.user_id) AS user_id, count(link_id) AS links_removed
FROM ${account_outcomes} AS outcomes
LEFT JOIN shop_users ON lower(shop_users.email) = if(accepted, lower(outcomes.email), NULL)
LEFT JOIN user_roles ON user_roles.user_id = shop_users.user_id
GROUP BY request_id, outcomes.email, accepted, message
