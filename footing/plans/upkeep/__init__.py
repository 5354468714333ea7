"""Batch jobs that build and repair stored tables."""
