"""A Bloom filter built and probed with DataFrame functions, and an anti join that uses it to shuffle fewer rows."""

from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

MAX_FILTER_BYTES = 128 << 20
BITS_PER_KEY = 16
NUM_HASHES = 6

_PAGE_WORDS = 64


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter that stores all bits of a key in one 64-bit word.

    The filter is a table of at most `page_count` 512-byte pages, which bounds its broadcast size. Exceeding its
    capacity raises the false positive rate but never causes false negatives.
    """

    pages: DataFrame
    page_count: int

    @classmethod
    def of(cls, keys_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> "BloomFilter":
        """Build a filter from the first column of `keys_df`, which is scanned twice."""
        size_bytes = min(keys_df.count() * BITS_PER_KEY / 8, max_bytes)
        page_count = max(1, ceil(size_bytes / (8 * _PAGE_WORDS)))
        page, slot, mask = _bloom_position(col(keys_df.columns[0]), page_count)
        words = keys_df.groupBy(page.alias("page"), slot.alias("slot")).agg(
            bit_or(mask).alias("word")
        )
        sparse = words.groupBy("page").agg(
            map_from_entries(collect_list(struct("slot", "word"))).alias("words")
        )
        slots = sequence(lit(0), lit(_PAGE_WORDS - 1))
        dense = transform(
            slots, lambda slot: coalesce(try_element_at("words", slot), lit(0))
        )
        return cls(
            sparse.select(
                col("page").alias("_bloom_page"), dense.alias("_bloom_words")
            ),
            page_count,
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches on `key`, without shuffling it."""
        page, slot, mask = _bloom_position(key, self.page_count)
        pages = broadcast(self.pages)
        might_contain = (pages["_bloom_page"] == page) & (
            pages["_bloom_words"][slot].bitwiseAND(mask) == mask
        )
        return df.join(pages, might_contain, "left_semi"), df.join(
            pages, might_contain, "left_anti"
        )


def bloom_anti_join(
    df: DataFrame, join_keys: list[Column], excluded_df: DataFrame
) -> DataFrame:
    """Anti join `df` with the materialized `excluded_df` on null-safe keys, shuffling only Bloom filter matches."""
    candidates_df, unmatched_df = BloomFilter.of(excluded_df).split(df, join_keys[0])
    excluded_df = excluded_df.toDF(*[f"_listed_{i}" for i in range(len(join_keys))])
    join_condition = [key.eqNullSafe(excluded_df[i]) for i, key in enumerate(join_keys)]
    return unmatched_df.union(
        candidates_df.join(excluded_df, join_condition, "left_anti")
    )


def _bloom_position(key: Column, page_count: int) -> tuple[Column, Column, Column]:
    """Return a key's page index, its word index within the page, and its bit mask within the word."""
    key_hash = xxhash64(key)

    def extract_six_bits(index: int) -> Column:
        return shiftrightunsigned(key_hash, 58 - 6 * index).bitwiseAND(63).cast("int")

    bits = [
        call_function("shiftleft", lit(1).cast("long"), extract_six_bits(i))
        for i in range(NUM_HASHES)
    ]
    return (
        pmod(key_hash, lit(page_count)),
        extract_six_bits(NUM_HASHES),
        reduce(Column.bitwiseOR, bits),
    )
