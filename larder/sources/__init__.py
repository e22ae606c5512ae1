"""Data sources and sinks: input tables, topics, storage layers and databases."""
