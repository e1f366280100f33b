SELECT seq, event_type, accepted, message, order_id, status_after FROM ${event_outcomes}
