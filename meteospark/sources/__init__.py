"""Data sources and sinks: table schemas, readers and writers."""
