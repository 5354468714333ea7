"""Reports on each customer's scores over time."""
