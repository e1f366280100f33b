WITH deletions AS (
    SELECT DISTINCT request_id AS deletion_id, lower(email) AS deleted_email, ts AS deleted_at
    FROM request_log SEMI JOIN (FROM ${account_outcomes} WHERE accepted AND route = 'delete') USING (request_id)
), calls AS (
    FROM ${guarded_calls} SEMI JOIN (FROM ${authorize_requests} WHERE allowed) USING (request_id)
)
SELECT request_id, lower(email) AS email, route, ts, token_issued_at, deletion_id, deleted_at
FROM calls JOIN deletions ON deleted_email = lower(email) AND deletion_id < request_id
QUALIFY deletion_id = max(deletion_id) OVER (PARTITION BY request_id) AND token_issued_at <= deleted_at
