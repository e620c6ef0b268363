"""Forecasts beyond the last observed week: per-series statistical methods and model scenarios."""
