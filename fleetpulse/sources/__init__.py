"""Data sources and sinks: Parquet datasets, the store, log files and relational databases."""
