"""Schemas of the corpus tables in a data directory."""

from wickline.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = Table("pages", "page_id bigint, url string, html string")

# Binary labels (0 or 1) for a subset of the documents.
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")

# Evaluation items, which must be excluded from training data.
BENCHMARK = Table("benchmark", "item_id bigint, text string")
