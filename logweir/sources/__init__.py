"""Data sources and sinks: log files, topics, dumps, datasets and result tables."""
