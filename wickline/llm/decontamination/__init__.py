"""Detect benchmark contamination in documents, including edited copies of benchmark text."""

from wickline.llm.decontamination.search import Tolerance, drop_contaminated, find_leaks

__all__ = ["Tolerance", "drop_contaminated", "find_leaks"]
