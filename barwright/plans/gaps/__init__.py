"""Reports on where, when and why minutes are missing."""
