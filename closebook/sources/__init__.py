"""Data sources and sinks: input folders, keyed tables, landing files, exports and databases."""
