"""Spark ML models trained on pixels and per-field time series."""
