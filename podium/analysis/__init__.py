"""DataFrame transformations that build and analyze the medal layer."""
