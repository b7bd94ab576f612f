"""Test exact deduplication with Bloom filters."""

import hashlib

from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, sha2, unhex, when

from tests.comparing import assert_same_rows, assert_same_table
from tests.llm.corpus import documents, with_conflicting_columns
from wickline.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    split_duplicate_candidates,
)


def test_handles_nulls_duplicate_rows_and_long_texts(spark):
    long_text = "x" * 3_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "Same"),
        (3, "Same"),
        (None, "sAME"),
        (None, "no id"),
        (5, f"{long_text}a"),
        (6, f"{long_text}b"),
    ]
    marked = mark_exact_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        marked.drop("text_sha256"),
        [
            *[
                (1, 2, 2, False),
                (2, 2, 2, True),
                (3, 3, 3, True),
                (3, 3, 3, True),
                (None, 3, 3, False),
            ],
            *[(None, None, 1, True), (5, 5, 1, True), (6, 6, 1, True)],
        ],
    )
    assert (
        marked.filter("doc_id = 3").first().text_sha256
        == hashlib.sha256(b"same").hexdigest()
    )


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    text = (
        when(col("id") < 10_000, 0)
        .when(col("id") < 11_000, floor(col("id") / 2))
        .otherwise(col("id"))
    )
    digests = spark.range(30_000).withColumn(
        "digest", unhex(sha2(text.cast("string"), 256))
    )
    candidates, unique_rows = split_duplicate_candidates(digests, rows_per_shard=10_000)
    assert unique_rows.agg(F.min("id")).first()[0] >= 11_000
    assert 11_000 <= candidates.count() < 11_300


def test_saturated_bloom_filter_gives_the_same_result(spark):
    docs = documents(
        spark, [(doc_id, f"text {doc_id % 3000}") for doc_id in range(5000)]
    )
    assert_same_table(
        mark_exact_duplicates(docs, max_filter_bytes=512), mark_exact_duplicates(docs)
    )


def test_deduplication_keeps_last_duplicate_with_all_columns(spark):
    docs = with_conflicting_columns(documents(spark, [(1, "a"), (2, "A"), (3, "b")]))
    assert_same_table(drop_exact_duplicates(docs), docs.filter("doc_id > 1"))


def test_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
