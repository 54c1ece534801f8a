"""Readers and writers for input tables, the raw folder, stored tables and CSV files."""
