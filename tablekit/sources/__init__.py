"""Sources and sinks: Parquet and catalog tables, CSV files, JDBC, table writes."""
