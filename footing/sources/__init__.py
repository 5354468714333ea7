"""Data sources and sinks: feeds, tables, output writers and scratch storage."""
