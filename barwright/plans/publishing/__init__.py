"""Jobs that write and validate each pair's deliverables."""
