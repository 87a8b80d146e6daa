"""Sources: Parquet tables, CSV exports, database tables and the range feed."""
