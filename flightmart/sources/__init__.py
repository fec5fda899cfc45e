"""Sources and sinks: fixed-schema table and CSV scans, landed-feed parsing,
query scans and table writers."""
