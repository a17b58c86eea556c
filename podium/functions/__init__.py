"""Column expressions for text, timestamps, medal scoring and HTML parsing."""
