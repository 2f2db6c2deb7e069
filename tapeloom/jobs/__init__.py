"""Batch jobs that write tables."""
