WITH order_events AS (FROM main.order_events WHERE event_type = 'pick_up')
SELECT seq, accepted, message, order_id, courier_address FROM ${event_outcomes}
