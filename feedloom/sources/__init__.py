"""Data sources and sinks: Parquet tables, the three file feeds and the store."""
