"""Sources and sinks: tables, CSV files, uploaded delimited files."""
