"""Sources and sinks: tables, logs, NMEA, queue messages, spool and JDBC."""
