"""Writers for log tables, topics and archives. Each recovers from interruption without losing or duplicating rows."""
