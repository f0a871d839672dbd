"""Jobs that turn quotes and vendor downloads into raw segment files."""
