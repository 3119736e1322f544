"""Data sources and sinks: Parquet tables, landed CSV files, source databases and calendar dimensions."""
