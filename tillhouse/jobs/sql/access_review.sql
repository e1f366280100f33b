SELECT request_id, lower(calls.email) AS email, required_role, count(user_id) > 0 AS known,
       coalesce(bool_or(list_contains(roles, required_role)), false) AS allowed,
       claimed AND NOT allowed AS unbacked_claim
FROM ${guarded_calls} AS calls LEFT JOIN ${user_profiles} AS users ON lower(users.email) = lower(calls.email)
GROUP BY request_id, calls.email, required_role, claimed
