"""DataFrame operators: checks, day bookkeeping, geocoding, star schema and marts."""
