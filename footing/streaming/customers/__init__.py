"""Stateful per-customer jobs: visit sessions, score jump alerts and inactivity gaps.

These jobs never drop late records, so a result may have to be retracted. Watermarks do not support
retraction, so the jobs keep their state in tables and update the rows of each batch's customers.
"""
