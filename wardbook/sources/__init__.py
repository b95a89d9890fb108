"""Sources and sinks: warehouse Parquet tables, the raw feed (Parquet or CSV),
CSV export, table layouts and JDBC."""
