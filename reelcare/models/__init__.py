"""Spark ML models that impute missing values in the film and patient data."""
