"""Forecasting, scoring and clustering models trained on the trade data."""
