"""Continuous, audited one-minute currency bars on Apache Spark."""

__version__ = "0.1.0"
