"""Music-data business logic as DataFrame transformations; nothing here writes to a table."""
