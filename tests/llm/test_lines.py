"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    reference_component_roots,
    levenshtein,
    prose,
    with_changed_words,
    with_conflicting_columns,
    with_typos,
)
from wickline.llm.lines import find_repeated_lines, remove_repeated_lines, segments
from wickline.llm.lines.dedup import MAX_DIFFERING_BITS
from wickline.llm.lines.edits import edit_distance, least_edits, within_edits
from wickline.llm.lines.simhash import compute_fingerprints


def are_candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left == right).any(axis=-1) & (
        np.bitwise_count(left ^ right).sum(axis=-1) <= MAX_DIFFERING_BITS
    )


@settings(deadline=None, max_examples=300)
@given(st.text("ab ", max_size=25), st.text("ab ", max_size=25))
def test_edit_distance_matches_reference(left, right):
    distance = levenshtein(left, right)
    assert edit_distance(left, right) == distance
    assert within_edits(left, right, distance) and not within_edits(
        left, right, distance - 1
    )


@pytest.mark.parametrize("chars", [1, 62, 63, 64, 150, 400])
def test_prefixes_give_lower_bound_on_edit_distance(chars):
    # The typos are synthetic.
    rng = random.Random(6)
    lines = [
        with_typos(prose(n % 2, 30), rng.randint(0, 40), rng)[rng.randint(0, 20) :]
        for n in range(20)
    ]
    left_indices, right_indices = np.triu_indices(len(lines))
    distances = [
        edit_distance(lines[i], lines[j]) for i, j in zip(left_indices, right_indices)
    ]
    assert (least_edits(lines, left_indices, right_indices, chars) <= distances).all()
    assert (
        least_edits(["a" * 400, "ab" * 200], np.array([0]), np.array([1]), chars)
        == chars // 2
    )


@pytest.mark.parametrize(
    ("words", "changes", "least_recall"),
    [(10, 1, 0.9), (60, 1, 0.98), (60, 2, 0.8), (600, 3, 0.9)],
)
def test_near_duplicates_are_simhash_candidates(words, changes, least_recall):
    rng = random.Random(1)
    lines = [prose(seed, words) for seed in range(300)]
    fingerprints = compute_fingerprints([line.encode() for line in lines])
    edited_fingerprints = compute_fingerprints(
        [with_changed_words(line, changes, rng).encode() for line in lines]
    )
    assert are_candidates(fingerprints, edited_fingerprints).mean() >= least_recall
    assert not are_candidates(fingerprints[1:], fingerprints[:-1]).any()


def test_fingerprints_are_independent_of_batching():
    lines = [
        prose(seed, num_words).encode()
        for seed, num_words in enumerate([1, 700, 3, 255, 256, 40])
    ]
    assert (
        compute_fingerprints(lines)
        == np.concatenate([compute_fingerprints([line]) for line in lines])
    ).all()


def test_tiled_approximate_dedup_matches_brute_force(spark):
    rng = random.Random(2)
    lines = [
        with_changed_words(
            prose(rng.choice([0, 0, 0, 1, 2]), 14), rng.randint(0, 3), rng
        )
        for _ in range(300)
    ]
    lines += [" ".join(rng.sample(prose(0, 14).split(), 14)) for _ in range(10)] + [
        prose(s, 8) for s in range(10, 60)
    ]
    rng.shuffle(lines)
    hashes = compute_fingerprints([line.encode() for line in lines])
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(lines), 2)
        if are_candidates(hashes[i], hashes[j])
        and 5 * edit_distance(left, right) <= max(len(left), len(right))
    ]
    roots = reference_component_roots(range(len(lines)), edges)
    expected = [
        (*divmod(line, 4), *divmod(root, 4))
        for line, root in roots.items()
        if line != root
    ]
    assert len(expected) > 100 + len(lines) - len(set(lines))

    docs = documents(
        spark,
        [
            (doc_id, "\n".join(lines[4 * doc_id : 4 * doc_id + 4]))
            for doc_id in range(90)
        ],
    )
    assert_same_rows(
        find_repeated_lines(docs, max_meeting_load=30_000, approximate=True).drop(
            "text_hash"
        ),
        expected,
    )


def duplicates_by_edit_distance(
    lines: list[str], similarity_pct: int
) -> dict[int, int]:
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(lines), 2)
        if abs(len(left) - len(right))
        <= (max_edits := (100 - similarity_pct) * max(len(left), len(right)) // 100)
        and edit_distance(left, right) <= max_edits
    ]
    return {
        line: root
        for line, root in reference_component_roots(range(len(lines)), edges).items()
        if line != root
    }


@pytest.mark.parametrize("max_load", [None, 2000])
def test_finds_all_pairs_meeting_similarity_threshold(spark, max_load):
    # The lines and their corruptions are synthetic.
    rng, lines = random.Random(3), []
    for seed, num_words in enumerate([1, 2, 3, 5, 8, 14, 30, 60] * 5):
        line = prose(seed, num_words)
        substituted = "".join(
            "0" if pos % 5 == 4 else char for pos, char in enumerate(line)
        )
        misspelled = " ".join(with_typos(line, len(line) // 5, rng).split())
        lines += [
            line,
            substituted,
            misspelled,
            with_changed_words(line, -(-num_words // 5), rng),
        ]
    rng.shuffle(lines)
    expected = duplicates_by_edit_distance(lines, 80)
    assert 80 < len(expected) < 120
    duplicates = find_repeated_lines(
        documents(spark, enumerate(lines)), max_meeting_load=max_load
    )
    assert_same_rows(duplicates.select("doc_id", "kept_id"), list(expected.items()))


def test_each_shuffle_is_at_most_twice_the_input_size(spark, monkeypatch):
    shuffle_row_counts = []
    map_groups = segments.map_groups

    def map_groups_spy(tiles, *args):
        shuffle_row_counts.append(tiles.count())
        return map_groups(tiles, *args)

    monkeypatch.setattr(segments, "map_groups", map_groups_spy)
    monkeypatch.setattr(segments, "_MIN_BLOCKS", 4)
    monkeypatch.setattr(segments, "_MIN_TILES_PER_CORE", 0, raising=False)
    # The lines and their near-duplicates are synthetic.
    rng = random.Random(7)
    lines = ["".join(rng.choices("abcdefgh", k=50)) for _ in range(40)]
    lines += [line[:40] + "0" * 10 for line in lines]
    duplicates = find_repeated_lines(
        documents(spark, enumerate(lines)), max_meeting_load=6000
    )
    assert_same_rows(
        duplicates.select("doc_id", "kept_id"),
        [(40 + doc_id, doc_id) for doc_id in range(40)],
    )
    assert max(shuffle_row_counts) <= 2 * len(lines) < sum(shuffle_row_counts)


@pytest.mark.parametrize("percent", [50, 80, 95])
@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnopé字"])
def test_segment_count_filter_keeps_pairs_at_threshold(monkeypatch, letters, percent):
    monkeypatch.setattr(segments, "_MIN_PAIRS_TO_COUNT", 0)
    monkeypatch.setattr(segments, "_SHORTER_AT_ONCE", 7)
    # The lines and their corruptions are synthetic.
    rng = random.Random(5)
    for length in [*range(2, 42), 99, 100, 165, 400, 1100]:
        line, edits = (
            "".join(rng.choices(letters, k=length)),
            (100 - percent) * length // 100,
        )
        half, positions = edits // 2, {length * n // edits for n in range(edits)}
        variants = [
            line[edits:],
            line[: length - edits],
            line[half:] + "1" * half,
            "2" * half + line[: length - half],
        ]
        variants += [
            "".join(new if n in positions else old for n, old in enumerate(line))
            for new in ("", "3")
        ]
        variants += [
            with_typos(line, edits + extra, rng, "456")
            for extra in (0, 0, length // 10)
        ]
        lines = [text for text in dict.fromkeys([line, *variants]) if text]
        rng.shuffle(lines)
        block_ids = [0] * len(lines)
        tile = pa.table(
            {
                "line": range(len(lines)),
                "wording": lines,
                "own": block_ids,
                "other": block_ids,
            }
        )
        edges = segments._link_blocks(percent / 100, tile)
        assert dict(zip(edges["line"], edges["root"])) == duplicates_by_edit_distance(
            lines, percent
        )


def test_segment_count_filter_prunes_long_unrelated_lines(monkeypatch):
    compared = []

    def least_edits_spy(lines, left_indices, right_indices, prefix_length):
        compared.extend(left_indices)
        return least_edits(lines, left_indices, right_indices, prefix_length)

    monkeypatch.setattr(segments, "least_edits", least_edits_spy)
    # The lines and their corruptions are synthetic.
    rng = random.Random(8)
    lines = ["".join(rng.choices("abcde", k=700)) for _ in range(60)]
    lines += [lines[0][70:] + "1" * 70, lines[1][:200] + lines[1][340:]]
    block_ids = [0] * len(lines)
    tile = pa.table(
        {
            "line": range(len(lines)),
            "wording": lines,
            "own": block_ids,
            "other": block_ids,
        }
    )
    edges = segments._link_blocks(0.8, tile)
    assert dict(zip(edges["line"], edges["root"])) == {60: 0, 61: 1}
    assert len(compared) < len(lines)


def links_in_one_tile(lines: list[str], similarity: float) -> dict[int, int]:
    block_ids = [0] * len(lines)
    tile = pa.table(
        {
            "line": range(len(lines)),
            "wording": lines,
            "own": block_ids,
            "other": block_ids,
        }
    )
    edges = segments._link_blocks(similarity, tile)
    return dict(zip(edges["line"], edges["root"]))


def test_frequent_words_do_not_make_unrelated_lines_candidates(monkeypatch):
    compared = []

    def least_edits_spy(lines, left_indices, right_indices, prefix_length):
        compared.extend(left_indices)
        return least_edits(lines, left_indices, right_indices, prefix_length)

    monkeypatch.setattr(segments, "least_edits", least_edits_spy)
    # The words, the lines and the corrupted copy are synthetic.
    rng = random.Random(9)
    syllables = "th he in er an re on at en nd ti es or ed st nt ea ou ing tion".split()
    words = [
        "".join(rng.choices(syllables, k=1 + min(rank // 20, rng.randint(1, 3))))
        for rank in range(5000)
    ]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    lines = [" ".join(rng.choices(words, weights, k=500))[:1500] for _ in range(100)]
    lines.append(
        "".join("0" if pos % 5 == 4 else char for pos, char in enumerate(lines[0]))
    )
    assert links_in_one_tile(lines, 0.8) == {100: 0}
    assert len(compared) < len(lines)


@pytest.mark.parametrize("percent", [0, 10, 65, 80, 90, 100])
def test_dedup_of_repetitive_lines_matches_brute_force(percent):
    # The lines and their corruptions are synthetic.
    rng, lines = random.Random(10), []
    for pattern in ["a", "ha ", "buy now ", "字šɡ"]:
        for length in [3, 30, 36, 200, 1300]:
            line = (pattern * length)[:length]
            lines += [
                with_typos(line, length * typo_pct // 100, rng, "0123456789")
                for typo_pct in (0, 2, 10, 20, 30)
            ]
    lines = [line for line in dict.fromkeys(lines) if line]
    assert links_in_one_tile(lines, percent / 100) == duplicates_by_edit_distance(
        lines, percent
    )


@pytest.mark.parametrize("blocks", [1, 2])
def test_large_near_duplicate_cluster_keeps_edges_to_other_lines(blocks):
    # The lines and their corruptions are synthetic.
    rng, original = random.Random(12), prose(0, 20)
    lines = [with_changed_words(original, 1, rng) for _ in range(250)]
    lines += [line[12:-12] for line in lines[:10]] + [
        line.center(len(line) + 30, "0") for line in lines[:10]
    ]
    lines = list(dict.fromkeys([*lines, *(prose(seed, 20) for seed in range(1, 10))]))
    block_ids = (
        np.argsort(np.argsort([len(line) for line in lines])) * blocks // len(lines)
    )
    tile = pa.table(
        {
            "line": range(len(lines)),
            "wording": lines,
            "own": block_ids,
            "other": blocks - 1 - block_ids,
        }
    )
    edges = segments._link_blocks(0.8, tile)
    actual = dict(zip(edges["line"], edges["root"]))
    expected = duplicates_by_edit_distance(lines, 80)
    assert actual.items() <= expected.items()
    for (i, left), (j, right) in combinations(enumerate(lines), 2):
        if block_ids[i] + block_ids[j] == blocks - 1 and actual.get(i, i) != actual.get(
            j, j
        ):
            assert 5 * edit_distance(left, right) > max(len(left), len(right))


def test_lines_sharing_only_a_prefix_skip_full_comparison(monkeypatch):
    compared = []

    def within_edits_spy(left, right, max_edits):
        compared.append(left)
        return within_edits(left, right, max_edits)

    monkeypatch.setattr(segments, "within_edits", within_edits_spy)
    # The lines and the corrupted copy are synthetic.
    rng = random.Random(11)
    prefix, *suffixes = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=120)) for _ in range(51)
    )
    lines = [prefix[:80] + suffix for suffix in suffixes]
    lines.append(lines[0][:160] + "0" * 40)
    assert links_in_one_tile(lines, 0.8) == {50: 0}
    assert len(compared) == 1


def test_removes_only_duplicate_lines(spark):
    long_line = prose(3, 100_000)
    expected = {
        (1, "All rights reserved.\n\n---\nOwn line\r\nown  LINE!\n"): (
            "All rights reserved.\n\n---\nOwn line\r\n",
            1,
        ),
        (2, "---\nall rights, reserved\n\nreserved rights all"): (
            "---\n\nreserved rights all",
            1,
        ),
        (2, "Same id, other text"): ("Same id, other text", 0),
        (3, "ALL RIGHTS RESERVED"): ("", 1),
        (4, None): (None, 0),
        (5, ""): ("", 0),
        (None, "No id"): ("No id", 0),
        (6, f"no id\n{long_line}"): (long_line, 1),
        (7, f"first\n{long_line}s\nlast"): ("first\nlast", 1),
        (8, "again\n" * 50_000): ("again\n", 49_999),
    }
    rows = [*expected, (2, "Same id, other text")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped = remove_repeated_lines(docs)
    assert deduped.columns == [*docs.columns, "lines_removed"]
    assert_same_rows(
        deduped.select("doc_id", "text", "lines_removed"),
        [(row[0], *expected[row]) for row in rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_handles_empty_input_and_blank_documents(spark, rows):
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows)), [(*row, 0) for row in rows]
    )
