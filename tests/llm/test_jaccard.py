"""Test the metric-space similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_same_rows, assert_same_table
from tests.llm.corpus import (
    documents,
    reference_component_roots,
    prose,
    with_changed_words,
    with_conflicting_columns,
)
from wickline.llm.jaccard import drop_near_copies, jaccard_join, join
from wickline.llm.jaccard.geometry import SetCollection, similar_pairs, voronoi_cells


def brute_force_components(
    texts: list[str], width: int, threshold: Fraction
) -> list[tuple]:
    tokenized = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        - {()}
        for words in tokenized
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]
    roots = reference_component_roots(range(len(shingle_sets)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingles), roots[doc_id], degrees[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def make_dense_corpus() -> list[str]:
    """Generate a dense near-duplicate cluster, sliding windows, mixed passages, short texts and exact duplicates."""
    rng = random.Random(2)
    texts = [
        with_changed_words(prose(0, 120), rng.randint(0, 4), rng) for _ in range(120)
    ]
    words = prose(1, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 4)]
    passages = [prose(seed, 25) for seed in range(2, 9)]
    texts += [
        with_changed_words(" ".join(rng.sample(passages, 3)), rng.randint(0, 1), rng)
        for _ in range(250)
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randint(0, 14))) for _ in range(120)]
    texts += [prose(seed, 50) for seed in range(10, 40)] + rng.sample(texts, 30)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8)])
def test_region_splitting_and_tiling_preserve_all_edges(
    spark, monkeypatch, width, threshold
):
    levels, original_split = [], join._split_regions
    monkeypatch.setattr(
        join,
        "_split_regions",
        lambda *args: levels.append(args[-1]) or original_split(*args),
    )
    texts = make_dense_corpus()
    joined = jaccard_join(
        documents(spark, enumerate(texts)), width, threshold, max_region_load=12_000
    )
    assert_same_rows(
        joined, brute_force_components(texts, width, Fraction(str(threshold)))
    )
    assert max(levels) >= 1


def as_sets(sets: list[set]) -> SetCollection:
    return SetCollection(
        np.array([element for elements in sets for element in elements]),
        np.array([len(elements) for elements in sets]),
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1), Fraction(9, 10), Fraction(4, 5), Fraction(1, 2)]
)
def test_similar_pairs_yields_each_pair_once(threshold):
    rng = random.Random(3)
    sets = [
        set(rng.sample(range(start, start + 40), rng.randint(37, 40)))
        for start in rng.choices(range(150), k=600)
    ]
    actual = [
        tuple(sorted((rows[row], columns[column])))
        for rows, columns, is_similar in similar_pairs(as_sets(sets), threshold)
        for row, column in zip(*np.nonzero(is_similar))
    ]
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= threshold * len(a | b)
    ]
    assert sorted(actual) == expected and expected


def test_only_sets_near_a_cell_boundary_are_replicated():
    sets = as_sets([set(range(start, start + 100)) for start in range(61)])
    primary_cells, membership = voronoi_cells(
        sets, np.arange(61), np.array([0, 60]), Fraction(9, 10)
    )
    assert primary_cells.tolist() == [1] * 31 + [2] * 30
    assert np.flatnonzero(membership[:, 1] & membership[:, 2]).tolist() == list(
        range(31, 39)
    )


def test_handles_ties_nulls_duplicate_rows_and_long_texts(spark):
    long_text = prose(4, 150_000)
    rows = [(1, "a b c d e f g h i"), (2, "A b c d e\tf g h"), (3, "a b c d e f g")]
    rows += [
        (4, None),
        (5, ""),
        (6, " \n"),
        (None, "twice"),
        (7, "twice"),
        (7, "twice"),
        (8, "x"),
        (8, "t u v w x y"),
    ]
    rows += [
        (9, long_text),
        (10, f"{long_text} and more"),
        (11, long_text[: len(long_text) // 2] + prose(5, 75_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    joined = jaccard_join(docs)
    singletons = [(doc_id, doc_id, 0) for doc_id in (3, 4, 5, 6, 7, 8, 11)]
    assert_same_rows(
        joined.drop("n_shingles"),
        [(1, 1, 1), (2, 1, 1), (9, 9, 1), (10, 9, 1), *singletons],
    )
    assert [row.n_shingles for row in joined.orderBy("doc_id").collect()][:9] == [
        5,
        4,
        3,
        0,
        0,
        0,
        1,
        2,
        149_996,
    ]
    assert_same_table(
        drop_near_copies(docs), docs.filter("doc_id IS NULL OR doc_id NOT IN (2, 10)")
    )


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
