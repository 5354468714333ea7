"""Batch jobs and reports, grouped by subject.

Transformations take and return DataFrames. Entry points with the signature
``(spark, data_dir)`` apply them to the tables in a data directory.
"""
