"""Data sources and sinks: feeds, input tables, JSON files and lake tables."""
