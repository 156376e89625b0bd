"""Sources and sinks: given tables, hour-partitioned history tables, the API, JDBC."""
