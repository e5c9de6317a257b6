"""Data sources and sinks: paginated sources, table storage and scratch space."""
