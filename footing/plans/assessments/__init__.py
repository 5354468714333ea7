"""Reports on the timed step tests that risk scores are derived from."""
