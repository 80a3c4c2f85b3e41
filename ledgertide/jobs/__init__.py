"""Batch jobs that write tables. Each is safe to interrupt at any point and rerun."""
