"""Data quality checks for the plausibility and consistency of incoming data."""
