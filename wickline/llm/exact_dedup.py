"""Exact deduplication using two Bloom filter passes.

The first pass checks each text's hash against a filter of previously seen hashes and adds the hits to a second filter.
The second pass checks every row against that filter: duplicate candidates are shuffled and grouped by SHA-256, and all
other rows skip the shuffle. A false positive costs one extra shuffled row but never affects the result.

The first filter grows with the row count, so it is partitioned into fixed-size shards. Tasks send four bytes per text
to the relevant shard, which is far cheaper than sending per-task partial filters. Only the second filter, which holds
the repeated hashes, is broadcast, and its size is capped at `max_filter_bytes`.
"""

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, lower, pmod, xxhash64

from wickline.llm.support.arrays import (
    to_list_array,
    distinct,
    flatten_list_array,
    mix64,
    concat_ranges,
    runs,
    is_run_start,
)
from wickline.llm.support.bloom import (
    BITS_PER_KEY,
    MAX_FILTER_BYTES,
    NUM_HASHES,
    BloomFilter,
    bloom_anti_join,
)
from wickline.llm.support.tasks import map_batches, map_groups, map_texts
from wickline.operators.skew import with_group_aggregates
from wickline.storage.scratch import materialize, materialize_result

ROWS_PER_SHARD = 100_000

_KEYS_PER_BATCH = 4096


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Mark exact duplicates, returning doc_id, keep_id, group_size, kept and text_sha256 for every row.

    Texts are duplicates if they are identical after ASCII lowercasing, and the largest id in each group is kept. Null
    text is treated as empty, and texts are hashed without truncation. Null ids rank below all other ids. Repeated rows
    each count towards the group size and get the same result. Empty input produces empty output.
    """
    passthrough_columns = [col(id_column).alias("doc_id")]
    digests = materialize(
        map_texts(
            docs, text_column, passthrough_columns, _compute_digests, "digest binary"
        ),
        "digests",
    )
    candidates, unique_rows = split_duplicate_candidates(
        digests, max_filter_bytes, rows_per_shard
    )
    grouped = with_group_aggregates(
        candidates, "digest", "doc_id", keep_id=F.max("doc_id"), group_size=count("*")
    )
    singletons = unique_rows.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    return singletons.unionByName(grouped).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Drop rows whose id is not kept for any text by `mark_exact_duplicates`. All columns are preserved."""

    def find_dropped_ids() -> DataFrame:
        keep_flags = (
            mark_exact_duplicates(docs, id_column, text_column)
            .groupBy("doc_id")
            .agg(bool_or("kept").alias("kept"))
        )
        return keep_flags.filter(~col("kept")).select("doc_id")

    return bloom_anti_join(
        docs,
        [col(id_column)],
        materialize_result(docs.sparkSession, "copies", find_dropped_ids),
    )


def split_duplicate_candidates(
    digests: DataFrame,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized table into rows whose `digest` may be duplicated and rows where it is definitely unique."""
    key = _bloom_filter_key(shards=max(1, ceil(digests.count() / rows_per_shard)))
    packets = map_batches(
        digests.select(key.alias("key")),
        _pack_keys_by_shard,
        "shard bigint, keys array<int>",
    )
    repeated_keys = materialize(
        map_groups(packets, ["shard"], _find_bloom_filter_hits, "key bigint"),
        "repeated-hashes",
    )
    return BloomFilter.of(repeated_keys, max_filter_bytes).split(digests, key)


def _compute_digests(texts: list[str]) -> dict:
    return {
        "digest": [hashlib.sha256(text.encode().lower()).digest() for text in texts]
    }


def _bloom_filter_key(shards: int) -> Column:
    """Hash a digest to a value with the shard id in the upper 32 bits and the shard-local key in the lower 32."""
    return pmod(xxhash64("digest"), lit(shards << 32))


def _pack_keys_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group keys by shard. Hot keys are capped at two occurrences per batch, which is enough to detect a duplicate."""
    for batch in batches:
        keys = np.sort(batch["key"].to_numpy())
        keys = keys[concat_ranges(0, runs(keys)[1]) < 2]
        starts, lengths = runs(keys >> 32)
        yield pa.record_batch(
            {
                "shard": keys[starts] >> 32,
                "keys": to_list_array(keys.astype(np.int32), lengths),
            }
        )


def _find_bloom_filter_hits(packets: pa.Table) -> dict:
    """Insert a shard's keys into a Bloom filter and return those that may have been seen before."""
    keys = flatten_list_array(packets["keys"])[0].view(np.uint32).astype(np.int64) | (
        packets["shard"][0].as_py() << 32
    )
    bitset = np.zeros(ceil(len(keys) * BITS_PER_KEY / 64), np.uint64)
    hits = []
    for start in range(0, len(keys), _KEYS_PER_BATCH):
        batch_keys = np.sort(keys[start : start + _KEYS_PER_BATCH])
        hashes = mix64(batch_keys)
        word_indices = hashes % np.uint64(len(bitset))
        bit_positions = mix64(hashes).view(np.uint8).reshape(-1, 8)[:, :NUM_HASHES] % 64
        masks = np.bitwise_or.reduce(
            np.uint64(1) << bit_positions.astype(np.uint64), axis=1
        )
        hits.append(
            batch_keys[
                (bitset[word_indices] & masks == masks) | ~is_run_start(batch_keys)
            ]
        )
        np.bitwise_or.at(bitset, word_indices, masks)
    return {"key": distinct(np.concatenate(hits))}
