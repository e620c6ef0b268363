"""Data quality checks for issues that ingestion, joins and encoding would silently ignore."""
