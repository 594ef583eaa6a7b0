"""Sources and sinks: landing CSV drops, lakehouse tables, broker messages."""
