"""Corpus-wide removal of exact and near-duplicate lines."""

from wickline.llm.lines.dedup import find_repeated_lines, remove_repeated_lines

__all__ = ["find_repeated_lines", "remove_repeated_lines"]
