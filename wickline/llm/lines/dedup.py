"""Fuzzy line deduplication: join on pigeonhole segments, verify edit similarity and keep one occurrence per cluster.

Lines are normalised to lower-case words without punctuation. Identical lines form one node, identified by a 64-bit
hash. Two distinct lines are linked if their edit similarity, 1 - distance / max(length), meets the threshold. The
default, exact search finds every such link.

The optional approximate search only compares lines whose SimHash fingerprints share a block and differ in at most a
quarter of their bits. Lines that share a block are bucketed by their minimum line hash, with one entry per bucket
however many blocks they share, and only their texts are fetched. A bucket too large for one task is split into tiles,
never truncated.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from wickline.llm.lines.edits import within_edits
from wickline.llm.lines.segments import MAX_TILE_LOAD, link_similar_lines
from wickline.llm.lines.simhash import BLOCKS, compute_fingerprints
from wickline.llm.support.arrays import segment_ids, concat_ranges
from wickline.llm.support.bloom import BloomFilter
from wickline.llm.support.postings import replicate_to_tiles, find_shared_postings
from wickline.llm.support.tasks import SOURCE_ROW, map_batches, map_texts
from wickline.llm.support.text import (
    LINE_FEED,
    to_code_points,
    normalise,
    from_code_points,
)
from wickline.operators.components import component_roots
from wickline.operators.parsing import with_parsed
from wickline.operators.skew import SALT, salt_column, with_group_aggregates
from wickline.storage.scratch import materialize, materialize_result

# Maximum load per task, in characters. Each line adds a fixed overhead, which also bounds the number of comparisons.
MAX_BUCKET_LOAD = 2_000_000
_LOAD_PER_LINE = 1000

MAX_DIFFERING_BITS = 32 * BLOCKS // 4

# Join key for a fingerprint block: its index and its bits.
_KEY_DTYPE = np.dtype([("block", "u1"), ("bits", "<u4")])
_KEY_LOW_BITS = sum(1 << 8 * _KEY_DTYPE.itemsize * block for block in range(BLOCKS))
_KEY_HIGH_BITS = _KEY_LOW_BITS << 8 * _KEY_DTYPE.itemsize - 1


class _BucketMember(NamedTuple):
    leader: int
    tile: int
    side: int
    line: int
    keys: bytes
    wording: str


def remove_repeated_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    min_chars: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_column: str = "lines_removed",
    approximate: bool = False,
) -> DataFrame:
    """Remove the lines reported by `find_repeated_lines` and record the number removed in `count_column`.

    All rows and all remaining text are preserved. Null texts stay null, and a text with every line removed becomes
    empty. An existing column named `count_column` is overwritten.
    """
    duplicates = find_repeated_lines(
        docs, similarity, min_chars, id_column, text_column, approximate=approximate
    )
    removals = materialize(
        duplicates.groupBy("doc_id", "text_hash").agg(
            collect_set("line_no").alias("lines")
        ),
        "cuts",
    )
    candidates, unaffected = BloomFilter.of(removals).split(docs, col(id_column))
    id_alias, hash_alias, lines_alias = temp_columns = [
        f"{name}_{uuid.uuid4().hex}" for name in removals.columns
    ]
    join_condition = col(id_column).eqNullSafe(col(id_alias)) & (
        xxhash64(text_column) == col(hash_alias)
    )
    line_numbers = coalesce(lines_alias, array())
    updates = {
        text_column: _remove_lines(col(text_column), line_numbers),
        count_column: size(line_numbers),
    }
    updated = (
        candidates.join(removals.toDF(*temp_columns), join_condition, "left")
        .withColumns(updates)
        .drop(*temp_columns)
    )
    return unaffected.withColumn(count_column, lit(0)).union(updated)


def find_repeated_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    min_chars: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_meeting_load: int | None = None,
    approximate: bool = False,
) -> DataFrame:
    """Return every occurrence except the first in each cluster of linked lines.

    The output columns are doc_id, text_hash, line_no, kept_id and kept_line. Lines are split on line feeds and numbered
    from 0. Occurrences are ordered by document id, nulls first, then by position in the document. Null texts and lines
    shorter than `min_chars` after normalisation, such as blank lines, are never reported. Lines of any length are
    compared in full. Rows with the same id and text count as one document; `text_hash` distinguishes different texts
    that share an id. Empty input produces empty output.

    The cost is quadratic in the number of distinct lines. With `approximate` it is roughly linear, but many lines that
    differ by more than a word or two are missed.
    """
    texts = docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
    max_load = max_meeting_load or (MAX_BUCKET_LOAD if approximate else MAX_TILE_LOAD)
    build_result = partial(
        _find_duplicates, texts, similarity, max(min_chars, 1), max_load, approximate
    )
    return materialize_result(docs.sparkSession, "repeated-lines", build_result)


def _find_duplicates(
    texts: DataFrame,
    similarity: float,
    min_chars: int,
    max_load: int,
    approximate: bool,
) -> DataFrame:
    extract_lines = partial(
        _fingerprint_lines if approximate else _extract_line_records, min_chars
    )
    passthrough_columns = [col("doc_id"), xxhash64("text").alias("text_hash")]
    schema = (
        "line_no int, line bigint, keys binary"
        if approximate
        else "line_no int, line bigint"
    )
    occurrences = map_texts(texts, "text", passthrough_columns, extract_lines, schema)
    occurrences = materialize(occurrences, "lines").select("*", _line_location())
    occurrences = occurrences.withColumn(SALT, salt_column(texts.sparkSession, "place"))
    aggregates = [
        F.min("place").alias("first"),
        count("*").alias("uses"),
        collect_set(SALT).alias("salts"),
    ]
    lines = materialize(occurrences.groupBy("line").agg(*aggregates), "distinct-lines")

    if approximate:
        buckets = materialize(_assign_buckets(occurrences), "meetings")
        locations = lines.join(buckets, "line", "left_semi").select(
            col("first").alias("place")
        )
        candidate_texts = _fetch_line_texts(texts, materialize(locations, "places"))
        normalised_lines = map_texts(
            candidate_texts,
            "text",
            [],
            extract_lines,
            "line bigint, keys binary, wording string",
        )
        links = _find_bucket_links(
            buckets.join(normalised_lines, "line"), similarity, max_load
        )
    else:
        normalised_lines = map_texts(
            texts, "text", [], extract_lines, "line bigint, wording string"
        ).distinct()
        links = link_similar_lines(
            materialize(normalised_lines, "wordings"), similarity, max_load
        )

    roots = component_roots(links)
    linked = roots.union(roots.select("root", "root").distinct()).withColumnRenamed(
        "node", "line"
    )
    duplicates = lines.join(linked, "line", "left").filter(
        (col("uses") > 1) | col("root").isNotNull()
    )
    duplicates = duplicates.withColumn("root", coalesce("root", "line"))
    clusters = with_group_aggregates(
        duplicates, "root", spread_by="line", kept=F.min("first")
    )
    clustered_occurrences = occurrences.join(
        clusters.select("line", explode("salts").alias(SALT), "kept"), ["line", SALT]
    )
    kept_columns = [
        col("kept.doc_id").alias("kept_id"),
        col("kept.line_no").alias("kept_line"),
    ]
    return (
        clustered_occurrences.filter(col("place") != col("kept"))
        .select("place.*", *kept_columns)
        .distinct()
    )


def _extract_line_records(min_chars: int, texts: list[str]) -> dict:
    code_points = to_code_points("".join(f"{text}\n" for text in texts))
    normalised_lines = from_code_points(
        normalise(code_points, np.flatnonzero(code_points == LINE_FEED))[0]
    ).split("\n")[:-1]
    eligible_indices = [
        index for index, line in enumerate(normalised_lines) if len(line) >= min_chars
    ]
    encoded = [normalised_lines[index].encode() for index in eligible_indices]
    line_counts = np.array([text.count("\n") + 1 for text in texts])
    return {
        SOURCE_ROW: segment_ids(line_counts)[eligible_indices],
        "line_no": concat_ranges(0, line_counts)[eligible_indices],
        "line": np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64).view(np.int64),
        "wording": encoded,
    }


def _fingerprint_lines(min_chars: int, texts: list[str]) -> dict:
    lines = _extract_line_records(min_chars, texts)
    keys = np.empty((len(lines["wording"]), BLOCKS), _KEY_DTYPE)
    keys["block"], keys["bits"] = np.arange(BLOCKS), compute_fingerprints(
        lines["wording"]
    )
    return lines | {
        "keys": keys.view(f"V{BLOCKS * _KEY_DTYPE.itemsize}").ravel().tolist()
    }


def _assign_buckets(occurrences: DataFrame) -> DataFrame:
    """Return (line, leader) for blocks shared by distinct lines, where `leader` is the block's minimum line hash."""
    line_keys = occurrences.withColumnRenamed("line", "owner")
    shared_postings = find_shared_postings(
        line_keys, _KEY_DTYPE.itemsize, BLOCKS * occurrences.count()
    )
    bucketed = with_group_aggregates(
        materialize(shared_postings, "shared-blocks"),
        "key",
        "owner",
        leader=F.min("owner"),
    )
    return bucketed.select(col("owner").alias("line"), "leader").distinct()


def _fetch_line_texts(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Fetch the line text at each materialized location. A Bloom filter keeps most other lines out of the shuffle."""
    hashed = with_parsed(texts, "text_hash", xxhash64("text"))
    lines = hashed.select(
        "doc_id", "text_hash", posexplode(split("text", "\n")).alias("line_no", "text")
    )
    candidates, _ = BloomFilter.of(locations).split(
        lines.select(_line_location(), "text"), col("place")
    )
    return candidates.dropDuplicates(["place"]).join(locations, "place", "left_semi")


def _line_location() -> Column:
    return struct("doc_id", "text_hash", "line_no").alias("place")


def _find_bucket_links(
    bucket_members: DataFrame, similarity: float, max_load: int
) -> DataFrame:
    load = F.sum(length("wording") + _LOAD_PER_LINE)
    with_stats = with_group_aggregates(
        materialize(bucket_members, "attendees"),
        "leader",
        "line",
        load=load,
        members=count("*"),
    )
    num_blocks = when(
        col("load") > max_load, least(ceil(2 * col("load") / max_load), "members")
    ).otherwise(1)
    tiles = (
        replicate_to_tiles(with_stats, "line", num_blocks)
        .repartition("leader", "tile")
        .sortWithinPartitions("leader", "tile", "line")
    )
    return map_batches(
        tiles.select(*_BucketMember._fields),
        partial(_link_tiles, similarity),
        "line bigint, root bigint",
    )


def _link_tiles(
    similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each line to the minimum line hash of its connected component within the tile."""
    rows = chain.from_iterable(
        map(_BucketMember, *batch.to_pydict().values()) for batch in batches
    )
    tiles = (tile for _, tile in groupby(rows, attrgetter("leader", "tile")))
    links = chain.from_iterable(_link_tile(tile, similarity) for tile in tiles)
    while chunk := list(islice(links, 10_000)):
        yield pa.record_batch(dict(zip(("line", "root"), zip(*chunk))))


def _link_tile(
    tile: Iterable[_BucketMember], similarity: float
) -> Iterator[tuple[int, int]]:
    """Merge each line with every cluster it matches. Comparisons with a cluster stop at the first match."""
    clusters: list[list[tuple[int, _BucketMember]]] = []
    for current in tile:
        bits = int.from_bytes(current.keys, "little")
        merged, unmatched = [(bits, current)], []
        for cluster in clusters:
            candidates = (
                other
                for other_bits, other in cluster
                if not other.side & current.side
                and _is_fingerprint_match(bits ^ other_bits)
            )
            if any(
                _are_similar(current.wording, other.wording, similarity)
                for other in candidates
            ):
                merged += cluster
            else:
                unmatched.append(cluster)
        clusters = [*unmatched, merged]
    for cluster in clusters:
        root = min(member.line for _, member in cluster)
        yield from ((member.line, root) for _, member in cluster if member.line != root)


def _is_fingerprint_match(xor_bits: int) -> bool:
    """Check the Hamming distance and require an identical block. Only a zero key borrows when each is decremented."""
    return (
        xor_bits.bit_count() <= MAX_DIFFERING_BITS
        and (xor_bits - _KEY_LOW_BITS) & ~xor_bits & _KEY_HIGH_BITS != 0
    )


def _are_similar(left: str, right: str, similarity: float) -> bool:
    return within_edits(
        left, right, int((1 - similarity) * max(len(left), len(right)) + 1e-9)
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    # Bind the lines to a lambda argument so the text is split once instead of once per line.
    return when(
        text.isNotNull(), transform(array(split(text, "\n")), join_remaining_lines)[0]
    )
