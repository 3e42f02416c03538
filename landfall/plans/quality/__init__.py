"""Data quality checks on the raw tables."""
