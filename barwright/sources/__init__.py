"""Readers and writers for input tables, text files, deliverables and atomically updated tables."""
