"""Data quality checks for the raw layer. They report findings or write copies, and never modify the layer itself."""
