-- Each event with its verdict and the state it leaves, taking every order through its events one by one.
WITH RECURSIVE attempts AS MATERIALIZED (
    SELECT *, if(order_id IS NULL, 1, row_number() OVER (PARTITION BY order_id ORDER BY seq)) AS turn
    FROM (SELECT DISTINCT * FROM order_events WHERE event_type IN ('pay', 'pick_up', 'deliver'))
    LEFT JOIN (SELECT order_id, customer_address, price FROM shop_orders JOIN escrows USING (order_id))
        ON order_id = if(regexp_full_match(order_ref, ' *[+-]?\d+ *'), try_cast(order_ref AS BIGINT), NULL)
), walk(order_id, turn, seq, message, status, paid, picked, delivered) AS (
    (
        SELECT order_id, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, status, paid, picked, delivered
        FROM shop_orders JOIN escrows USING (order_id)
        UNION ALL SELECT NULL, 0, NULL, NULL, 'UNKNOWN', false, false, false
    )
    UNION ALL
    SELECT order_id, turn, seq, fault,
           CASE done WHEN 'pick_up' THEN 'PENDING' WHEN 'deliver' THEN 'COMPLETE' ELSE status END,
           paid OR done = 'pay', picked OR done = 'pick_up', delivered OR done = 'deliver'
    FROM (
        SELECT attempts.order_id, attempts.turn, attempts.seq, status, paid, picked, delivered, CASE
            WHEN coalesce(order_ref, '') IN ('', '0') THEN 'Missing order id.'
            WHEN status <> if(event_type = 'deliver', 'PENDING', 'CREATED') THEN 'Invalid order id.'
            WHEN event_type = 'pick_up' THEN CASE
                WHEN coalesce(address, '') = '' THEN 'Missing address.'
                WHEN NOT regexp_full_match(address, '(0[xX])?[0-9a-fA-F]{40}') THEN 'Invalid address.'
                WHEN NOT paid THEN 'Transfer not complete.'
                WHEN picked THEN 'Already picked up.'
            END
            WHEN credential_error IS NOT NULL THEN credential_error
            WHEN regexp_replace(lower(address), '^0x', '')
                IS DISTINCT FROM regexp_replace(lower(customer_address), '^0x', '') THEN 'Invalid customer account.'
            WHEN event_type = 'pay' AND paid THEN 'Transfer already complete.'
            WHEN event_type = 'deliver' AND NOT picked THEN 'Delivery not complete.'
            WHEN event_type = 'deliver' AND delivered THEN 'Already delivered'
            WHEN NOT funds_ok THEN 'Insufficient funds.'
        END AS fault, if(fault IS NULL, event_type, 'nothing') AS done
        FROM walk JOIN attempts ON attempts.order_id IS NOT DISTINCT
            FROM walk.order_id AND attempts.turn = walk.turn + 1
    )
)
SELECT seq, ts, email, event_type, message IS NULL AS accepted, message, paid AS paid_after,
       if(accepted, walk.order_id, NULL) AS order_id,
       if(accepted, status, NULL) AS status_after,
       if(accepted AND event_type = 'pay', trunc(price)::BIGINT, NULL) AS amount,
       if(accepted AND event_type = 'pick_up', address, NULL) AS courier_address
FROM walk JOIN attempts USING (seq)
