"""Column expressions: CSV field splitting, timestamp and number parsing."""
