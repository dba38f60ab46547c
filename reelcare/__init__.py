"""PySpark jobs that build a film catalog and a health-claims eligibility table.

``reelcare.jobs`` lists every job; ``python -m reelcare`` runs them from the command line.
"""
