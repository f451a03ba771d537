"""I/O layer: schema definitions, input tables, stored tables, CSV files and scratch storage."""
