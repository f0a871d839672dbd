"""Reusable DataFrame transformations. None of them processes all of a pair's data in a single task."""
