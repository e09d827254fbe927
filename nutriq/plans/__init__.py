"""Batch jobs that read tables, apply operators and write results in a crash-safe order."""
