"""Audits of published deliveries."""
