"""Test the q-gram filter and banded alignment against a full edit-distance matrix. Benchmark items are synthetic."""

import random

import numpy as np
import pytest

from tests.building import append_parquet_file, frame
from tests.comparing import assert_same_rows, assert_same_table, run_sql
from tests.llm.corpus import (
    documents,
    levenshtein,
    prose,
    with_conflicting_columns,
    with_typos,
)
from wickline.llm import queries
from wickline.llm.decontamination import drop_contaminated, find_leaks, qgrams
from wickline.llm.support.text import to_code_points
from wickline.llm.tables import BENCHMARK, DOCUMENTS

QUESTION = "Which river runs through the old town of Lower Tessing?"


def benchmark(spark, rows):
    return frame(spark, "item_id bigint, text string", rows)


@pytest.mark.parametrize(
    ("letters", "rate"), [("ab", 0.1), ("abcd", 0.1), ("abcé字", 0.25), ("abcd", 0)]
)
def test_finds_exactly_the_passages_within_max_edit_distance(
    monkeypatch, letters, rate
):
    monkeypatch.setattr(qgrams, "_MAX_HITS_AT_ONCE", 500)
    rng = random.Random(4)

    def random_text(min_length: int, max_length: int) -> str:
        return "".join(rng.choices(letters, k=rng.randint(min_length, max_length)))

    passages = [random_text(24, 70) for _ in range(5)] + ["ab" * 20]
    max_edits = np.array([int(rate * len(passage)) for passage in passages])
    mutated_passages = [
        with_typos(passages[n], rng.randint(0, 2 * max_edits[n] + 1), rng, letters)
        for n in list(range(6)) * 12
    ]
    texts = [
        random_text(0, 20) + text + random_text(0, 20) for text in mutated_passages
    ] + [passages[0][:20], passages[0][20:], ""]
    distances = {
        (t, p): levenshtein(a, b, anywhere=True)
        for t, b in enumerate(texts)
        for p, a in enumerate(passages)
    }

    matches = qgrams.PassageIndex(passages, max_edits).search(texts)
    assert {match[:2]: match.edits for match in matches} == {
        k: d for k, d in distances.items() if d <= max_edits[k[1]]
    }
    assert all(
        levenshtein(passages[m.passage], texts[m.text][m.start : m.end]) == m.edits
        for m in matches
    )
    assert 20 < len(matches) < len(mutated_passages)


def test_unrelated_text_yields_no_candidate_bands():
    index = qgrams.PassageIndex(
        [prose(seed, 12) for seed in range(200)], np.full(200, 6)
    )
    assert (
        sum(
            len(passages)
            for passages, _ in index.candidate_bands(to_code_points(prose(999, 20_000)))
        )
        == 0
    )


def test_overlapping_windows_do_not_multiply_hits_for_scattered_phrases(monkeypatch):
    hit_counts, original_runs = [], qgrams.runs
    monkeypatch.setattr(
        qgrams, "runs", lambda keys: hit_counts.append(len(keys)) or original_runs(keys)
    )
    rng = random.Random(5)
    item = "".join(rng.choices("abcdefghijklmnop", k=600))
    windows = [item[start : start + 64] for start in range(0, len(item) - 63, 13)]
    phrases = [item[start : start + 10] for start in rng.choices(range(590), k=500)]
    index = qgrams.PassageIndex(windows, np.full(len(windows), 6))
    assert index.search([("0" * 100).join(phrases), windows[3]]) == [(1, 3, 0, 64, 0)]
    assert sum(hit_counts) < 3 * len(phrases)


def test_finds_leaks_despite_case_punctuation_typos_and_edge_case_rows(spark):
    long_text = prose(1, 300_000)
    essay = prose(2, 100)
    edited = "WHICH river -- runs thru the old town\nof Lower Tesing"
    rows = [
        (1, f"Quiz: {QUESTION} Guess!"),
        (2, edited),
        (3, f"{long_text} {QUESTION}"),
        (None, QUESTION),
        (4, essay[200:400]),
    ]
    rows += [
        (1, "Same id, and clean."),
        (None, "Yes"),
        (5, None),
        (6, ""),
        (7, "Which river runs through the town?"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, rows[1]]))
    items = with_conflicting_columns(
        benchmark(
            spark, [(0, QUESTION), (0, QUESTION), (None, essay), (2, "Yes"), (3, None)]
        )
    )

    leaks = find_leaks(docs, items, passages_per_block=4)
    assert_same_rows(
        leaks.filter("item_id = 0").select("doc_id", "start", "end", "edits"),
        [
            (1, 6, 60, 0),
            *[(2, 0, len(edited), 4)] * 2,
            (3, len(long_text) + 1, len(long_text) + 55, 0),
            (None, 0, 54, 0),
        ],
    )
    other_leaks = leaks.filter("item_id IS DISTINCT FROM 0").collect()
    assert {(row.doc_id, row.item_id) for row in other_leaks} == {(4, None), (None, 2)}
    assert_same_table(
        drop_contaminated(docs, items),
        with_conflicting_columns(documents(spark, [rows[5], *rows[7:]])),
    )


def test_excerpt_is_found_at_any_offset_and_counted_once(spark, tmp_path):
    items = [prose(1, 60)[:300].strip(), prose(2, 30)[:120].strip()]
    excerpts = [
        (item_id, item[start : start + 64])
        for item_id, item in enumerate(items)
        for start in range(len(item) - 63)
    ]
    texts = [
        f"{prose(3, doc_id % 3)} {excerpt} {prose(4, doc_id % 2)}"
        for doc_id, (_, excerpt) in enumerate(excerpts)
    ] + items[:1]
    append_parquet_file(
        tmp_path,
        DOCUMENTS,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )
    append_parquet_file(tmp_path, BENCHMARK, list(enumerate(items)))
    assert_same_rows(
        queries.benchmark_leaks(spark, str(tmp_path)).select(
            "doc_id", "item_id", "n_passages"
        ),
        [(doc_id, item_id, 1) for doc_id, (item_id, _) in enumerate(excerpts)]
        + [(len(excerpts), 0, 4)],
    )


def test_short_items_match_whole_lines_and_documents(spark):
    texts = ["What is 7 + 5?", "Quiz\n  WHAT is 7+5\r\nwhat is 7 5", "What is\n\n7 + 5"]
    texts += ["So what is 7 + 5?", "What is 7 + 6?", "What is", "7 + 5", "?!", "", None]
    leaks = find_leaks(
        documents(spark, enumerate(texts)),
        benchmark(spark, [(0, texts[0]), (1, "?!"), (2, "")]),
    )
    assert_same_rows(
        leaks.select("doc_id", "item_id", "start", "end", "edits"),
        [(0, 0, 0, 13, 0), (1, 0, 7, 18, 0), (2, 0, 0, 14, 0)],
    )


def test_empty_documents_or_benchmark(spark):
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(0, QUESTION)])).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_every_verbatim_item_in_the_corpus_is_found(spark, medium_dir):
    verbatim_matches = run_sql(
        "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
        medium_dir,
    )
    expected = {tuple(row.values()) for row in verbatim_matches.to_pylist()}
    actual = set(
        queries.benchmark_leaks(spark, medium_dir).select("doc_id", "item_id").collect()
    )
    assert expected and expected <= actual and len(actual) <= 1.2 * len(expected)
