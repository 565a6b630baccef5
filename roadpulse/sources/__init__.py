"""Sources and sinks: tables, the sensor topic and the raw JSON zone."""
