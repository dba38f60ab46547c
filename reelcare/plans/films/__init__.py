"""The film catalog, its quality reports and its recommenders."""
