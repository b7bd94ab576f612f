"""Main text extraction from web pages using site template removal."""

from wickline.llm.extraction.templates import (
    Recurrence,
    extract_main_text,
    learn_templates,
)

__all__ = ["Recurrence", "extract_main_text", "learn_templates"]
