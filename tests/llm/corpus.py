"""Synthetic text generators and naive reference implementations for testing the operators."""

import random
import string
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import frame

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "digest",
    "score",
    "line",
    "region",
    "root",
    "count",
    "keys",
    "token",
    "host",
    "label",
    "text_hash",
    "payload",
    "chunk",
    "_salt",
    "_id",
    "_hash",
    "_text",
    "_repeats",
    "_bloom_page",
    "_listed_0",
    "odd.name",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return frame(spark, "doc_id bigint, text string", list(rows))


def pages(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None, str | None]]
) -> DataFrame:
    return frame(spark, "page_id bigint, url string, html string", list(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def prose(seed: int, num_words: int) -> str:
    """Generate random lowercase words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(num_words)
    )


def with_changed_words(text: str, num_changes: int, rng: random.Random) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = prose(rng.getrandbits(32), 1)
    return " ".join(words)


def with_typos(
    text: str,
    num_typos: int,
    rng: random.Random,
    alphabet: str = string.ascii_lowercase,
) -> str:
    for _ in range(num_typos):
        position, (num_deleted, num_inserted) = rng.randrange(len(text)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        text = (
            text[:position]
            + rng.choice(alphabet) * num_inserted
            + text[position + num_deleted :]
        )
    return text


def levenshtein(pattern: str, text: str, anywhere: bool = False) -> int:
    """Return the edit distance from `pattern` to `text`, or to its closest substring if `anywhere` is set."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def reference_component_roots(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
