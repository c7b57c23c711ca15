"""Output sinks: Parquet tables and logs, CSV exports, SQL tables, document collections and the minute store."""
