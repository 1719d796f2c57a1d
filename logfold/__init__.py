"""Batch and streaming Spark jobs that aggregate keyed record logs into counts, balances and lookup tables."""

__version__ = "0.1.0"
