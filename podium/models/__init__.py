"""Forecasting, clustering and recommendation models trained on historical medal data."""
