"""Sources and sinks: landed payloads, raw and curated file layers, JDBC export."""
