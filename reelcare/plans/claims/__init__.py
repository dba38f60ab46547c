"""The monthly eligibility job and related reports."""
