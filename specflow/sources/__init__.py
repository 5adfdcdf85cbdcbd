"""Sources and sinks: Parquet tables, JSON datasets, REST endpoints and the warehouse table."""
