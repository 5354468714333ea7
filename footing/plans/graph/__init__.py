"""Risk statistics by birth year and age for the risk graph."""
