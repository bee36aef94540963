"""Sources and sinks: Parquet and text tables, day-partitioned layouts, catalog tables, JDBC."""
