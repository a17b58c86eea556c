"""Extract relational datasets from the log of fetched pages."""
