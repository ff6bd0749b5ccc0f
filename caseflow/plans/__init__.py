"""Batch jobs for the bronze, silver and gold layers, and the research analyses built on them."""
