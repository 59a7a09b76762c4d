"""Generic DataFrame operators with no consumer-specific logic."""
