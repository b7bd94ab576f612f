"""Structured Streaming jobs.

Each `start_*` function starts a job that stores its tables and checkpoint under one `output` directory, and the
matching `read_*` function reads its results at any time. Restarting a job on the same directory resumes it without
data loss or duplicates. The named queries replay a stored table through a job until all available data is processed.
"""
