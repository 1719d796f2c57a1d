"""Structured Streaming applications.

The `run_*` functions are the entry points and take input, output and checkpoint locations.
Their companion `(spark, data_dir)` functions replay a stored log through an entry point, stopping
and restarting it during the replay, and return the published output. See `replay`.
"""
