"""Structured Streaming jobs for data preparation and profiling.

Each ``start_...`` function returns a running query that stores its checkpoint and results in one
output directory. Restarting with that directory resumes the query with exactly-once semantics. By
default, a query stops after processing all available data. With a trigger ``interval`` such as
``"1 minute"``, it keeps running.
"""
