WITH request_log AS (FROM main.request_log WHERE route <> 'delete')
SELECT request_id, email, replace(route, 'register_', '') AS role, accepted, message, user_id FROM ${account_outcomes}
