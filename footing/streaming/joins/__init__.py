"""Streaming risk joins: the unbounded join that feeds the graph, and time-bounded variants."""
