"""Corrections to event results and incremental updates to the tables derived from them."""
