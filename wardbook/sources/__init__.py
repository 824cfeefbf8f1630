"""I/O for CSV, Parquet, catalog and JDBC tables, and the shared scratch directory."""
