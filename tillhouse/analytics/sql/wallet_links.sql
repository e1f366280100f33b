SELECT DISTINCT lower(email) AS email, regexp_replace(lower(customer_address), '^0x', '') AS wallet
FROM shop_orders JOIN escrows USING (order_id)
