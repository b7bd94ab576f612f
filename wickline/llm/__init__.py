"""Text preparation for language model training: crawl archives, extraction, filtering, deduplication and tokenisation.

Every operator takes a DataFrame and the names of its input columns, and ignores all other columns regardless of their
names. Nothing outside this subpackage depends on it.
"""
