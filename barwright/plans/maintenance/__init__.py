"""Jobs that keep stored bars current as downloads and corrections arrive."""
