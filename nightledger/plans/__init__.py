"""Batch jobs that read from sources, apply operators and commit the results to the warehouse."""
