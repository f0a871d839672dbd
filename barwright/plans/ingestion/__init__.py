"""Jobs that read, parse and profile incoming raw data."""
