"""Batch jobs. Each reads from and writes to the given paths, and logs its results."""
