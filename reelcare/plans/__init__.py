"""Batch jobs, grouped by domain."""
