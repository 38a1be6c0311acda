"""Data quality checks on the feeds and on how well plays match the catalogue."""
