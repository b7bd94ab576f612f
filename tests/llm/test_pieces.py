"""Test the max-plus encoder against SentencePiece and check the encode/decode round trip."""

import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, prose, with_conflicting_columns
from wickline.llm import queries
from wickline.llm.pieces import decode, default_model_path, encode
from wickline.llm.pieces.lattice import Lattice, find_best_states, max_plus
from wickline.llm.pieces.vocabulary import Vocabulary
from wickline.llm.tables import DOCUMENTS

FRAGMENTS = [
    "a",
    "aaaa",
    "in",
    "tion",
    "the",
    " ",
    "     ",
    "\n",
    "\r",
    "\0",
    "=",
    "=====",
    "é",
    "字",
    "😀",
    "🜚",
    "<s>",
    "7",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=120).map("".join)

# Appending this field to a model file overrides the model type to unigram, keeping the same pieces and scores.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=default_model_path())


@pytest.fixture(scope="module")
def lattice() -> Lattice:
    return Lattice(Vocabulary(Path(default_model_path()).read_bytes()))


def encode_in_chunks(lattice: Lattice, text: str, chunk_chars: int) -> list[int]:
    chunks = lattice.chunks(lattice.vocabulary.normalise(text), chunk_chars)
    states = find_best_states([lattice.transfer_matrix(chunk) for chunk in chunks])
    return np.concatenate(
        [
            lattice.backtrace([chunk], states[n : n + 2])
            for n, chunk in enumerate(chunks)
        ]
    ).tolist()


@settings(deadline=None, max_examples=300)
@given(TEXTS | st.text(max_size=100), st.integers(32, 70))
def test_encoding_matches_sentencepiece_for_any_chunk_size(
    library, lattice, text, chunk_chars
):
    assert encode_in_chunks(lattice, text, chunk_chars) == library.encode(text)


@pytest.mark.parametrize(
    "text",
    [
        "a" * 1001,
        " " * 333 + "x",
        "-" * 517,
        "ha" * 400,
        prose(1, 200).replace(" ", ""),
    ],
)
@pytest.mark.parametrize("chunk_chars", [37, 450, 5000])
def test_chunked_encoding_matches_sentencepiece_without_word_boundaries(
    library, lattice, text, chunk_chars
):
    assert encode_in_chunks(lattice, text, chunk_chars) == library.encode(text)


def test_unigram_segmentation_has_optimal_score():
    model = Path(default_model_path()).read_bytes() + UNIGRAM_MODEL_OVERRIDE
    processor = SentencePieceProcessor(model_proto=model)
    lattice = Lattice(Vocabulary(model))
    for seed in range(20):
        text = prose(seed, 30).replace(" ", "", seed) + "ha" * 20 * seed
        actual = encode_in_chunks(lattice, text, 32 + 20 * seed)
        expected = processor.encode(text)
        assert processor.decode(actual) == text
        assert sum(map(processor.get_score, actual)) == sum(
            map(processor.get_score, expected)
        )


@pytest.mark.parametrize("count", [1, 2, 3, 5, 6])
def test_find_best_states_matches_brute_force(count):
    matrices = list(np.random.default_rng(count).normal(size=(count, 3, 3)))
    best = max(
        product(range(3), repeat=count + 1),
        key=lambda s: sum(m[a, b] for m, a, b in zip(matrices, s, s[1:])),
    )
    assert find_best_states(matrices) == list(best)


def test_max_plus_product_is_associative():
    a, b, c = np.random.default_rng(0).integers(-9, 9, (3, 4, 4))
    assert (max_plus(max_plus(a, b), c) == max_plus(a, max_plus(b, c))).all()


def test_handles_large_documents_nulls_and_duplicate_rows(spark, library):
    long_text = "".join(random.Random(1).choices(FRAGMENTS, k=150_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " short "),
        (4, long_text),
        (4, long_text),
        (4, prose(2, 900)),
        (None, prose(3, 900)),
        (5, "a▁b"),
    ]
    tokens = encode(with_conflicting_columns(documents(spark, rows)), chunk_chars=1000)
    assert_same_rows(
        tokens,
        [(doc_id, library.encode(text or ""), doc_id != 5) for doc_id, text in rows],
    )
    assert_same_rows(
        decode(with_conflicting_columns(tokens)),
        [(n, (text or "").replace("▁", " ")) for n, text in rows],
    )


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    hello_ids = library.encode("hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None],
        [*hello_ids, 99_999],
        [library.piece_to_id("<0xFF>")],
    ]
    texts = decode(
        spark.createDataFrame(
            enumerate(id_lists), "doc_id bigint, token_ids array<int>"
        )
    )
    assert_same_rows(
        texts, list(enumerate([None, "", "hello", "hello ⁇ ", "hello ⁇ ", "\ufffd"]))
    )


def test_handles_empty_input(spark):
    assert decode(encode(documents(spark, []))).collect() == []


def test_corpus_encoding_matches_sentencepiece(spark, library, medium_dir):
    rows = (
        queries.piece_tokens(spark, medium_dir)
        .join(DOCUMENTS.read(spark, medium_dir), "doc_id", "full")
        .collect()
    )
    assert all(
        row.round_trips and row.token_ids == library.encode(row.text) for row in rows
    )
