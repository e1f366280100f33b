SELECT request_id, route, lower(email) AS email, accepted, message FROM ${account_outcomes}
