WITH moves AS (
    SELECT order_id, arg_max(status_after, seq) AS new_status, list(event_type) AS steps,
           max(amount) AS deposit, max(courier_address) AS courier
    FROM ${event_outcomes} WHERE accepted GROUP BY order_id
)
SELECT order_id, coalesce(new_status, status) AS status,
       paid OR 'pay' IN coalesce(steps, []) AS paid,
       picked OR 'pick_up' IN coalesce(steps, []) AS picked,
       delivered OR 'deliver' IN coalesce(steps, []) AS delivered,
       coalesce(deposit, amount) AS amount, coalesce(courier, courier_address) AS courier_address,
       coalesce(len(steps), 0)::INT AS applied
FROM shop_orders LEFT JOIN escrows USING (order_id) LEFT JOIN moves USING (order_id)
