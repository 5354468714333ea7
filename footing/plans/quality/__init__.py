"""Data quality checks on the feeds: rejected records, anomalies, skipped data and drift."""
