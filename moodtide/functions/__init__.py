"""Column-level helpers. Each function takes and returns Columns."""
