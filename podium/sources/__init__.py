"""Data sources and sinks: schemas, storage layers, keyed tables and HTTP fetching."""
