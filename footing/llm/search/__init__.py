"""Exact nearest-neighbor search over vectors."""
