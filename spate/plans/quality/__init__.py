"""Data quality checks for the feed and the serving tables."""
