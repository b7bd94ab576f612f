"""Search a corpus for benchmark passages without shuffling the documents.

Passages are indexed in fixed-size blocks, which bounds the amount of data collected and broadcast. The corpus is
scanned once per block.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wickline.llm.decontamination.qgrams import PassageIndex
from wickline.llm.decontamination.short_items import LineIndex
from wickline.llm.support.bloom import bloom_anti_join
from wickline.llm.support.tasks import SOURCE_ROW, map_texts
from wickline.llm.support.text import normalised
from wickline.operators.skew import salted_lookup
from wickline.storage.scratch import materialize

PASSAGES_PER_BLOCK = 30_000

_PASSAGES_SCHEMA = "passage_no int, passage string, is_window boolean"


@dataclass(frozen=True)
class Tolerance:
    """Matching thresholds for leak detection. Texts are compared as lower-case words, without punctuation.

    An item is split into equal passages of one to two times `passage_chars`, and also into overlapping windows of
    exactly `passage_chars`. Either may differ by `edit_rate` insertions, deletions or substitutions per character,
    rounded down. A verbatim quote of at least `passage_chars` is always found, regardless of its offset in the item.

    An item shorter than `min_chars` would often match by chance, so it must equal whole lines of a document.
    """

    edit_rate: float = 0.1
    passage_chars: int = 64
    min_chars: int = 24

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate <= 0.3 and 1 <= self.min_chars <= self.passage_chars
        ):
            raise ValueError(
                "edit_rate must be from 0 to 0.3, and min_chars from 1 to passage_chars"
            )

    def edits_in(self, length: int) -> int:
        """Return the maximum edit distance for a passage of the given length."""
        return int(self.edit_rate * length + 1e-9)

    @property
    def window_stride(self) -> int:
        """The step between windows, small enough that the nearest one extends past a quote by at most the edit limit."""
        return min(
            2 * self.edits_in(self.passage_chars) + 1, max(1, self.passage_chars // 4)
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: Tolerance = Tolerance(),
    id_column: str = "doc_id",
    text_column: str = "text",
    passages_per_block: int = PASSAGES_PER_BLOCK,
) -> DataFrame:
    """Return one row per passage found in a document: doc_id, text_hash, item_id, passage_no, start, end and edits.

    `is_window` marks an item's overlapping windows, which are numbered after its other passages.

    `benchmark` must have `item_id` and `text` columns. Spans are in code points and refer to the first occurrence with
    the fewest edits. Null and empty texts on either side never match, and long texts are not truncated. Null ids are
    preserved, and `text_hash` distinguishes rows that share an id. Duplicate documents are each reported, while
    duplicate items are reported once. If either input is empty, so is the result.
    """
    split_items = partial(_split_into_passages, tolerance)
    passages = map_texts(
        benchmark, "text", [col("item_id")], split_items, _PASSAGES_SCHEMA
    )
    passages = materialize(passages.distinct(), "passages")
    distinct_passages = passages.select("passage").distinct()
    block_count = max(1, ceil(distinct_passages.count() / passages_per_block))
    key_columns = [
        col(id_column).alias("doc_id"),
        xxhash64(text_column).alias("text_hash"),
    ]

    def search_block(block: int) -> DataFrame:
        block_passages = distinct_passages.filter(
            pmod(xxhash64("passage"), lit(block_count)) == block
        )
        passage_texts = block_passages.toArrow()["passage"].to_pylist()
        indexes = docs.sparkSession.sparkContext.broadcast(
            _build_indexes(tolerance, passage_texts)
        )
        schema = "passage string, start bigint, end bigint, edits int"
        return map_texts(
            docs, text_column, key_columns, partial(_search_passages, indexes), schema
        )

    matches = materialize(
        reduce(DataFrame.union, map(search_block, range(block_count))), "leaks"
    )
    leaks = salted_lookup(matches, passages, "passage", spread_by="doc_id", how="inner")
    return leaks.select(
        "doc_id",
        "text_hash",
        "item_id",
        "passage_no",
        "start",
        "end",
        "edits",
        "is_window",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: Tolerance = Tolerance(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `docs` for which `find_leaks` finds no match, preserving all columns."""
    leaks = find_leaks(docs, benchmark, tolerance, id_column, text_column)
    contaminated = materialize(
        leaks.select("doc_id", "text_hash").distinct(), "contaminated"
    )
    return bloom_anti_join(docs, [col(id_column), xxhash64(text_column)], contaminated)


def _split_into_passages(tolerance: Tolerance, items: list[str]) -> dict:
    columns = {SOURCE_ROW: [], "passage_no": [], "passage": [], "is_window": []}
    for row, item in enumerate(map(normalised, items)):
        if item:
            passage_count = max(1, len(item) // tolerance.passage_chars)
            spans = list(
                pairwise(len(item) * np.arange(passage_count + 1) // passage_count)
            )
            if (last_start := len(item) - tolerance.passage_chars) > 0:
                starts = [*range(0, last_start, tolerance.window_stride), last_start]
                spans += [(start, start + tolerance.passage_chars) for start in starts]
            columns[SOURCE_ROW] += [row] * len(spans)
            columns["passage_no"] += range(len(spans))
            columns["passage"] += [item[start:end] for start, end in spans]
            columns["is_window"] += [
                passage_no >= passage_count for passage_no in range(len(spans))
            ]
    return columns


def _build_indexes(
    tolerance: Tolerance, passages: list[str]
) -> list[tuple[list[str], PassageIndex | LineIndex]]:
    indexes = []
    if long := [passage for passage in passages if len(passage) >= tolerance.min_chars]:
        indexes.append(
            (
                long,
                PassageIndex(
                    long,
                    np.array([tolerance.edits_in(len(passage)) for passage in long]),
                ),
            )
        )
    if short := [passage for passage in passages if len(passage) < tolerance.min_chars]:
        indexes.append((short, LineIndex(short)))
    return indexes


def _search_passages(block: Broadcast, texts: list[str]) -> dict:
    matches = [
        (passages[match.passage], match)
        for passages, index in block.value
        for match in index.search(texts)
    ]
    return {
        SOURCE_ROW: [match.text for _, match in matches],
        "passage": [passage for passage, _ in matches],
        **{
            name: [getattr(match, name) for _, match in matches]
            for name in ("start", "end", "edits")
        },
    }
