"""Predictive and clustering models trained on the shop's historical data."""
