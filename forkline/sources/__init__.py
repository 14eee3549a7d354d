"""Data sources and sinks: Parquet tables, CSV exports, topics and scratch directories."""
