"""Sources and sinks: declared-schema reads, JDBC reads and the versioned store."""
