"""Test the utilities shared by the corpus operators."""

import random
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.building import frame
from tests.comparing import physical_plan
from tests.llm.corpus import documents, reference_component_roots
from wickline.llm.support import postings
from wickline.llm.support.arrays import merge_components, slice_by_weight
from wickline.llm.support.bloom import BloomFilter, bloom_anti_join
from wickline.llm.support.text import normalised, hash_spans, find_true_runs
from wickline.llm.support.training import sample_labelled_docs


def test_normalisation_keeps_only_words_in_any_script():
    assert (
        normalised('  "Größe:  42 cm!"\n\t— ΕΛΛΆΔΑ, 東京… ')
        == "größe 42 cm ελλάδα 東京"
    )
    assert normalised("") == normalised("?! \n") == ""


@example_settings(deadline=None)
@given(st.lists(st.text("ab\0", min_size=1, max_size=20), max_size=30))
def test_span_hashes_are_equal_iff_spans_are_equal(words):
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    hashes = hash_spans(data, *find_true_runs(data != ord(" "))).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@example_settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_components_are_labelled_by_minimum_node_id(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert merge_components(np.arange(20), src, dst).tolist() == list(
        reference_component_roots(range(20), edges).values()
    )


def test_element_over_weight_limit_gets_its_own_slice():
    assert list(slice_by_weight(np.array([2, 2, 9, 1, 3, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_bloom_filter_has_no_false_negatives_few_false_positives_and_no_shuffle(spark):
    probe_df = spark.range(100_000).toDF("probed")
    matched_df, unmatched_df = BloomFilter.of(spark.range(5000)).split(
        probe_df, col("probed")
    )
    assert unmatched_df.agg(F.min("probed")).first()[0] >= 5000
    assert 5000 <= matched_df.count() == 100_000 - unmatched_df.count() < 6000
    assert "hashpartitioning(probed" not in physical_plan(matched_df)


def test_bloom_anti_join_is_null_safe_on_composite_keys(spark):
    docs = documents(spark, [(1, "a"), (1, "b"), (None, "c"), (None, None), (2, "a")])
    excluded_keys = documents(spark, [(1, "a"), (None, None)])
    result = bloom_anti_join(docs, [col("doc_id"), col("text")], excluded_keys)
    assert set(result.collect()) == {(1, "b"), (None, "c"), (2, "a")}


def test_finds_postings_for_keys_with_multiple_owners(spark):
    rng = random.Random(1)
    keys_by_owner = {
        owner: {0, *rng.sample(range(1, 20_000), 20)} for owner in range(300)
    }
    rows = [
        (owner, b"".join(key.to_bytes(5, "little") for key in keys))
        for owner, keys in keys_by_owner.items()
    ]
    key_counts = Counter(key for keys in keys_by_owner.values() for key in keys)
    df = frame(spark, "owner bigint, keys binary", rows + rows[:50] + [(-1, b"")])
    result = postings.find_shared_postings(
        df, 5, posting_count=7 * postings.POSTINGS_PER_BUCKET
    )
    assert set(result.collect()) == {
        (key, owner)
        for owner, keys in keys_by_owner.items()
        for key in keys
        if key_counts[key] > 1
    }


def test_hot_key_postings_are_spread_across_buckets():
    batches = [
        pa.record_batch({"owner": range(start, start + 100), "keys": [b"hot"] * 100})
        for start in range(0, 9000, 100)
    ]
    bucket_sizes = Counter()
    for row in pa.Table.from_batches(
        postings._pack_postings(3, 30, iter(batches))
    ).to_pylist():
        bucket_sizes[row["bucket"]] += len(row["keys"]) // 3
    assert bucket_sizes.total() == 9000 and max(bucket_sizes.values()) < 1200


def test_each_pair_in_a_group_is_assigned_to_exactly_one_tile(spark):
    rows = (
        postings.replicate_to_tiles(spark.range(60), "id", lit(5))
        .orderBy("tile", "id")
        .collect()
    )
    tiles = [list(tile) for _, tile in groupby(rows, lambda row: row.tile)]
    pairs = [
        (a.id, b.id)
        for tile in tiles
        for a, b in combinations(tile, 2)
        if not a.side & b.side
    ]
    assert sorted(pairs) == list(combinations(range(60), 2))
    assert max(map(len, tiles)) < 40


def test_training_sample_is_bounded_and_has_only_valid_labels(spark):
    docs = documents(
        spark, [(i % 500, f"text {i}") for i in range(1000)] + [(None, "no id")]
    )
    labels = frame(
        spark,
        "doc_id bigint, good int",
        [(n, [0, 1, None, 7][n % 4]) for n in range(500)] + [(None, 1)],
    )
    sample = sample_labelled_docs(docs, labels, "good", 20, "doc_id", "text").collect()
    assert len({row.doc_id for row in sample}) == len(sample) == 20
    assert all(row.label == row.doc_id % 4 for row in sample)
