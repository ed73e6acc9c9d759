"""Sources and sinks: the landing zone, minute-folder scans and layer tables."""
