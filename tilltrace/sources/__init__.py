"""Data sources and sinks: input tables, topics, dump directories and persisted tables."""
