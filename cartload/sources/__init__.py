"""Data sources and sinks: Parquet tables, dump files, databases, the lake and the catalog."""
