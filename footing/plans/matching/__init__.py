"""The batch join of scores to profiles, and diagnostics for that join."""
