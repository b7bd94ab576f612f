"""Test the additive quality model and its feature extraction."""

from collections import Counter

import numpy as np
import pytest

from tests.building import frame
from tests.llm.corpus import documents, prose, with_conflicting_columns
from wickline.llm import queries
from wickline.llm.quality import score_quality, train_quality_model
from wickline.llm.quality.additive import BoostingParams, fit
from wickline.llm.quality.features import FEATURES, extract_text_features
from wickline.llm.tables import LABELS


def test_extracts_expected_feature_values():
    actual = dict(
        zip(FEATURES, extract_text_features(["Go go go 42 |\nStop now.\nStop now."])[0])
    )
    expected = {
        "characters": 33,
        "upper_case_share": 3 / 33,
        "digit_share": 2 / 33,
        "space_share": 8 / 33,
        "symbol_share": 1 / 33,
        "wordless_token_share": 2 / 9,
        "distinct_word_share": 6 / 9,
        "top_word_share": 2 / 9,
        "doubled_word_share": 1 / 9,
        "words_per_line": 3,
        "finished_line_share": 2 / 3,
        "distinct_line_share": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_features_are_independent_of_batching():
    texts = ["a a", "", "a a a", "\n", "a", "😀 字"]
    assert (
        extract_text_features(texts)
        == np.concatenate([extract_text_features([text]) for text in texts])
    ).all()


def test_pairwise_terms_learn_feature_interactions():
    x = np.random.default_rng(1).uniform(-1, 1, (6000, 5))
    y = (x[:, 1] * x[:, 3] > 0).astype(int)
    pairwise, baseline = (
        fit(x[:4000], y[:4000], BoostingParams(pairs=num_pairs)) for num_pairs in (1, 0)
    )
    accuracies = [
        ((model.probabilities(x[4000:]) >= 0.5) == y[4000:]).mean()
        for model in (pairwise, baseline)
    ]
    assert pairwise.terms[-1].features == (1, 3)
    assert accuracies[0] > 0.93 and accuracies[1] < 0.6


def test_learns_non_monotonic_shape_function():
    x = np.random.default_rng(2).uniform(-1, 1, (2000, 2))
    model = fit(x, (abs(x[:, 0]) < 0.5).astype(int))
    assert model.probabilities(
        np.array([[-9.0, 0], [0, 0], [0.8, 0]])
    ).round().tolist() == [0, 1, 0]


def test_handles_nulls_duplicate_rows_and_long_texts(spark):
    # The spam is synthetic.
    texts = [
        f"{prose(n, 20 + n)}." if n % 2 else "BUY!! " * (20 + n) for n in range(60)
    ]
    labels = frame(
        spark,
        "doc_id bigint, quality int",
        [(n, n % 2) for n in range(61)] + [(None, 1), (1, None)],
    )
    model = train_quality_model(
        with_conflicting_columns(documents(spark, enumerate([*texts, None]))), labels
    )
    rows = [
        (1, None),
        (None, ""),
        (2, texts[1]),
        (2, texts[1]),
        (3, texts[1] + " BUY!!" * 400_000),
    ]
    scored = score_quality(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    null_score, empty_score, good_score, duplicate_score, spam_score = (
        row.score for row in scored
    )
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert (
        0 <= null_score == empty_score <= 1
        and spam_score < 0.5 < good_score == duplicate_score
    )


def test_handles_empty_documents_and_labels(spark):
    model = train_quality_model(documents(spark, []), frame(spark, LABELS.schema, []))
    assert score_quality(documents(spark, []), model).collect() == []
    assert score_quality(documents(spark, [(1, "text")]), model).first().score == 0.5


def test_per_class_recall_on_held_out_documents(spark, large_dir):
    scored = (
        queries.quality_scores(spark, large_dir)
        .filter("held_out")
        .join(LABELS.read(spark, large_dir), "doc_id")
    )
    confusion = Counter(map(tuple, scored.select("quality", "predicted").collect()))
    assert all(
        confusion[label, label] >= 0.95 * (confusion[label, 0] + confusion[label, 1])
        for label in (0, 1)
    )
