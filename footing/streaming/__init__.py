"""Structured Streaming jobs.

Each ``start_*`` function takes input feeds, a sink and a ``RunSettings``, and returns the running
query. Functions with the signature ``(spark, data_dir)`` run a job once over the recorded feeds in
a data directory and return its output.
"""
