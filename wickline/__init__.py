"""Batch and streaming analytics for daily share prices and their live feed, on Apache Spark."""

__version__ = "0.2.0"
