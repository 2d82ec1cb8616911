"""Reading the raw exports with declared schemas, and writing published tables."""
