"""I/O for input tables, raw files, requests, job outputs and databases."""
