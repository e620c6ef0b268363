"""Descriptive demand analytics. A series' zero-sales weeks are counted but never materialized."""
