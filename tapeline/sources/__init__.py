"""Data sources and sinks: Parquet tables, topics and the catalog."""
