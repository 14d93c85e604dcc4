"""Models trained on historical tickets: risk, duration, cause, routing, volume and topics."""
