"""Sources and sinks: tables, text lines, delimited files."""
