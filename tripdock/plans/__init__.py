"""Batch jobs that read a source, validate it and append it to a target."""
