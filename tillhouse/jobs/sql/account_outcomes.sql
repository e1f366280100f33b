-- Each sign-up and deletion with its verdict, taking every email through its requests one by one.
WITH RECURSIVE requests AS MATERIALIZED (
    SELECT DISTINCT request_id, route, if(route = 'delete', email, signup.email) AS email,
           signup.forename, signup.surname, CASE
        WHEN route = 'delete' THEN NULL
        WHEN coalesce(signup.forename, '') = '' THEN 'Field forename is missing.'
        WHEN coalesce(signup.surname, '') = '' THEN 'Field surname is missing.'
        WHEN coalesce(signup.email, '') = '' THEN 'Field email is missing.'
        WHEN coalesce(signup.password, '') = '' THEN 'Field password is missing.'
        WHEN NOT regexp_full_match(signup.email, '[^@\s\v]+@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}') THEN 'Invalid email.'
        WHEN length(signup.password) < 8 THEN 'Invalid password.'
    END AS fault
    FROM request_log
    WHERE route IN ('register_customer', 'register_courier') OR route = 'delete' AND request_log.email IS NOT NULL
), sound AS MATERIALIZED (
    SELECT request_id, route, lower(email) AS email_key,
           row_number() OVER (PARTITION BY email_key ORDER BY request_id) AS turn
    FROM requests WHERE fault IS NULL
), walk(email_key, turn, request_id, conflict, live) AS (
    SELECT email_key, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, email_key IN (SELECT lower(email) FROM shop_users)
    FROM sound WHERE turn = 1
    UNION ALL
    SELECT sound.email_key, sound.turn, sound.request_id,
           CASE WHEN route = 'delete' AND NOT live THEN 'Unknown user.'
                WHEN route <> 'delete' AND live THEN 'Email already exists.' END AS refusal,
           if(refusal IS NULL, NOT live, live)
    FROM walk JOIN sound ON sound.email_key = walk.email_key AND sound.turn = walk.turn + 1
)
SELECT *, if(creates, largest + count_if(creates) OVER (ORDER BY request_id), NULL)::BIGINT AS user_id
FROM (
    SELECT requests.*, coalesce(fault, conflict) AS message, message IS NULL AS accepted,
           accepted AND route <> 'delete' AS creates
    FROM requests LEFT JOIN walk USING (request_id)
), (SELECT coalesce(max(user_id), 0) AS largest FROM shop_users)
