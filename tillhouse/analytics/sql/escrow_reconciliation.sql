WITH compared AS (
    FROM shop_orders
    FULL JOIN (SELECT *, if(delivered, 'COMPLETE', if(picked, 'PENDING', 'CREATED')) AS implied_status FROM escrows)
        USING (order_id)
), matched AS (
    FROM compared WHERE status IS NOT NULL AND implied_status IS NOT NULL
), issues AS (
    SELECT order_id, 'no_escrow' AS issue FROM compared WHERE implied_status IS NULL
    UNION ALL SELECT order_id, 'no_order' FROM compared WHERE status IS NULL
    UNION ALL SELECT order_id, 'status_mismatch' FROM matched WHERE status <> implied_status
    UNION ALL SELECT order_id, 'skipped_step' FROM matched WHERE delivered > picked OR picked > paid
    UNION ALL SELECT order_id, 'wrong_amount' FROM matched WHERE amount <> if(paid, trunc(price), 0)
)
SELECT order_id, issue, status, implied_status, amount FROM issues JOIN compared USING (order_id)
