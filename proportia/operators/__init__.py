"""Generic DataFrame operators with no face-specific logic: column names are parameters."""
