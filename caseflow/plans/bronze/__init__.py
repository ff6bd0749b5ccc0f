"""Bronze layer: ingest landed search responses into a table of raw JSON documents."""
