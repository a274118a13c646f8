"""Sources and sinks: Parquet tables, delivered CSV files, JSON Lines snapshots."""
