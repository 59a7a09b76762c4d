"""Sources and sinks for reading events and writing results."""
