"""Convert texts to sets of hashed word shingles."""

import numpy as np

from wickline.llm.support.arrays import lengths_to_offsets, distinct, mix64
from wickline.llm.support.text import SPACE, hash_spans, find_true_runs

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TAB, _CARRIAGE_RETURN = ord("\t"), ord("\r")


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of `width` words.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than `width` words produces
    one shingle, and a text with no words produces none.
    """
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b" ".join(encoded).lower(), np.uint8)
    starts, ends = find_true_runs(
        (data != SPACE) & ((data < _TAB) | (data > _CARRIAGE_RETURN))
    )
    word_hashes = hash_spans(data, starts, ends)
    shingles = _hash_shingles(word_hashes, width)
    word_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    ).tolist()
    return [
        (
            distinct(shingles[start : end - width + 1])
            if end - start >= width
            else _hash_shingles(word_hashes[start:end], width)
        )
        for start, end in zip(word_offsets, word_offsets[1:])
    ]


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` words, or all the words as one shingle if there are fewer."""
    shingle_count = max(1, len(word_hashes) - width + 1)
    hashes = word_hashes[:shingle_count]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = (
            hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + shingle_count]
        )
    return mix64(hashes)
