"""Sources and sinks: tables, raw log lines, the versioned snapshot store."""
