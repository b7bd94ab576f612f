"""Batch jobs that read from and write to storage paths. Each is safe to rerun after an interruption at any point.

Their named queries run the whole job in shared scratch space, then read back and return its output.
"""
