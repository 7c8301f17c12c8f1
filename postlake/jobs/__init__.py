"""Batch jobs that read inputs, validate results and publish tables."""
