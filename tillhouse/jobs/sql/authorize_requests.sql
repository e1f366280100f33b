SELECT request_id, route, required_role, outcome = 'ok' AS allowed, outcome
FROM (
    SELECT *, CASE WHEN email IS NULL OR token_issued_at IS NULL THEN 'no_token'
                   WHEN ts >= token_issued_at + INTERVAL 1 HOUR THEN 'expired'
                   WHEN NOT claimed THEN 'wrong_role'
                   ELSE 'ok' END AS outcome
    FROM ${guarded_calls}
)
