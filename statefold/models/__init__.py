"""Models trained on the event log and the consumer table."""
