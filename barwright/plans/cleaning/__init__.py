"""Jobs that deduplicate, align, flag and fill bars."""
