"""I/O for input tables, CSV files, result tables and shared scratch storage."""
