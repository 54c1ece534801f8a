"""Batch jobs that write tables or files."""
