"""Sources and sinks: raw lending tables, staging loads, CSV and JDBC."""
