"""Footing: Spark jobs that join balance-risk scores to customer profiles and report on them."""

__version__ = "0.2.0"
