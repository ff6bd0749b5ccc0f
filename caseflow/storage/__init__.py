"""Output storage: the shared workspace, catalog tables and batch-updated tables."""
