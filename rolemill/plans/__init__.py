"""Batch jobs: each combines operators and commits its tables to a warehouse."""
