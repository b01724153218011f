"""Sources and sinks: raw-table readers, CSV and JDBC loads, staging, the table store."""
