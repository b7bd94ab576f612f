"""Exact Jaccard similarity join on word shingle sets, implemented as a metric-space join."""

from wickline.llm.jaccard.join import drop_near_copies, jaccard_join

__all__ = ["drop_near_copies", "jaccard_join"]
