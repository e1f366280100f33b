WITH order_events AS (FROM main.order_events WHERE event_type = 'pay')
SELECT seq, accepted, message, order_id, amount FROM ${event_outcomes}
