"""Queries that expose each stage of decoding the feeds into columns."""
