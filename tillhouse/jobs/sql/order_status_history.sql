SELECT order_id, (row_number() OVER in_turn - 1)::INT AS version, seq, status, paid, valid_from,
       lead(valid_from) OVER in_turn AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT order_id, NULL AS seq, status, paid, created_at AS valid_from
    FROM shop_orders LEFT JOIN escrows USING (order_id)
    UNION ALL
    SELECT order_id, seq, status_after, paid_after, ts FROM ${event_outcomes} WHERE accepted
)
WINDOW in_turn AS (PARTITION BY order_id ORDER BY seq NULLS FIRST)
