"""Readers and writers: declared input tables, CSV, HTML tables and stored results."""
