"""Data sources and sinks: input tables, logs, brokers and stored tables."""
