"""Batch jobs that read, validate and write tables."""
