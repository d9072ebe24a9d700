"""Readers and writers for job inputs and results, on any file system accessible to Spark."""
