"""Sources and sinks: input tables, delimited text, JDBC and staged datasets."""
