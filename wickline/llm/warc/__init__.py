"""WARC archives stored as seekable Zstandard bundles."""

from wickline.llm.warc.archive import (
    fetch_records,
    read_index,
    read_records,
    resolve_revisits,
    write_archive,
)

__all__ = [
    "fetch_records",
    "read_index",
    "read_records",
    "resolve_revisits",
    "write_archive",
]
