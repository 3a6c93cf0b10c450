"""Sources and sinks: tables, text files, JSON records and column/value pairs."""
