"""Idempotent batch jobs that read from directories, apply operators and write the results."""
