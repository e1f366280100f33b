SELECT seq, event_type, accepted, message FROM ${event_outcomes}
