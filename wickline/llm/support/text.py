"""Vectorised text normalisation and hashing on arrays of code points or bytes."""

import sys
import unicodedata
from functools import cache

import numpy as np

from wickline.llm.support.arrays import lengths_to_offsets, mix64, concat_ranges

SPACE, LINE_FEED = ord(" "), ord("\n")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LAST_LETTER_PLANE_END = 0x40000


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def from_code_points(code_points: np.ndarray) -> str:
    """Convert an array of Unicode code points to a string."""
    return code_points.tobytes().decode("utf-32-le")


def normalise(
    code_points: np.ndarray, separators: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Normalise texts to lowercase words of letters, marks and digits, separated by single spaces.

    `separators` holds the indices of the delimiters between texts and must include the last index. Each delimiter
    becomes a line feed. Returns the normalised code points and their indices in the input.
    """
    folded = _build_case_fold_table().take(code_points)
    folded[separators] = LINE_FEED
    keep_mask = folded != SPACE
    keep_mask[1:] |= folded[:-1] > SPACE
    source_indices = np.flatnonzero(keep_mask)
    before_separator = source_indices[np.searchsorted(source_indices, separators) - 1]
    keep_mask[before_separator] = folded[before_separator] != SPACE
    source_indices = np.flatnonzero(keep_mask)
    return folded.take(source_indices), source_indices


def normalised(text: str) -> str:
    """Apply `normalise` to a single string."""
    return from_code_points(
        normalise(to_code_points(f"{text}\n"), np.array([len(text)]))[0][:-1]
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def pack_leading_bytes(
    data: np.ndarray, starts: np.ndarray | slice, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack `lengths` bytes (at most eight) from each start offset into a little-endian integer."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return (
        np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[starts]
        & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    lengths = ends - starts
    hashes = mix64(pack_leading_bytes(data, starts, lengths)) + lengths.astype(
        np.uint64
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, extra_block_counts)
    offsets = 8 * concat_ranges(1, extra_block_counts)
    block_hashes = mix64(
        pack_leading_bytes(data, starts[span] + offsets, lengths[span] - offsets)
        + mix64(offsets)
    )
    hashes[long_spans] += np.add.reduceat(
        block_hashes, lengths_to_offsets(extra_block_counts)[:-1]
    )
    return mix64(hashes)


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table that maps word characters to lowercase and all other code points to a space."""
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    word_chars = [
        code
        for code in range(_LAST_LETTER_PLANE_END)
        if unicodedata.category(chr(code))[0] in "LMN"
    ]
    table[word_chars] = [ord(chr(code).lower()[0]) for code in word_chars]
    return table
