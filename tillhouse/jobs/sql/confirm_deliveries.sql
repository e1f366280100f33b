WITH order_events AS (FROM main.order_events WHERE event_type = 'deliver')
SELECT seq, accepted, message, order_id FROM ${event_outcomes}
