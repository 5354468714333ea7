"""Models trained on the risk scores."""
