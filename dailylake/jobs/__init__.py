"""Batch jobs that read, write and record their progress. Each is safe to rerun."""
