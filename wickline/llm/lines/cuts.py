"""Partition lines into segments that occur in few other lines.

The pigeonhole principle holds for any partitioning, so the choice affects the cost of the join but never its result.
"""

import numpy as np

from wickline.llm.support.text import to_code_points

# A segment is identified by the hash slot of its prefix. Collisions and padding only add false positives.
SLOT_BITS, MAX_GRAM_CHARS = 18, 8

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SAMPLE_CHARS, _CHARS_IN_CACHE = 1 << 20, 1 << 15

# Maximum offset of a segment boundary from its position in an even split.
_DRIFT = 10

# The low bits of each cost store the segment size choice that produced it, for backtracking.
_CHOICES, _UNREACHABLE = 8, 1 << 30


def pack_qgrams(texts: list[str], width: int) -> np.ndarray:
    """Pack the low bytes of the next eight characters at each line's first `width` positions (columns)."""
    char_bytes = np.empty((len(texts), width + MAX_GRAM_CHARS), np.uint8)
    padded_width = char_bytes.shape[1]
    for chunk in cache_sized_slices(char_bytes):
        padded_text = "".join(
            [text[:padded_width].ljust(padded_width, "\n") for text in texts[chunk]]
        )
        char_bytes[chunk] = to_code_points(padded_text).reshape(-1, padded_width)
    return np.ndarray(
        (len(texts), width), "<u8", char_bytes, strides=char_bytes.strides
    )


def hash_to_slots(qgrams: np.ndarray, gram_size: int) -> np.ndarray:
    """Hash each q-gram's first `gram_size` characters to a slot. The multiplier is shifted so the rest overflow."""
    slots = qgrams * np.uint64(
        (_HASH_MULTIPLIER << 8 * (MAX_GRAM_CHARS - gram_size)) % (1 << 64)
    )
    slots >>= 64 - SLOT_BITS
    return slots.view(np.int64)


def cache_sized_slices(matrix: np.ndarray) -> list[slice]:
    """Return row slices small enough to fit in the CPU cache."""
    chunk_size = max(1, _CHARS_IN_CACHE // matrix.shape[1])
    return [
        slice(start, start + chunk_size) for start in range(0, len(matrix), chunk_size)
    ]


class QGramCounts(dict):
    """Hash slot frequencies in an evenly spaced sample of lines, keyed by q-gram size."""

    def __init__(self, texts: list[str]):
        sample = "\n".join(texts[:: 1 + sum(map(len, texts)) // _SAMPLE_CHARS])[
            :_SAMPLE_CHARS
        ]
        self._grams = pack_qgrams([sample], len(sample) + 1)[0]
        self._chances = {}

    def __missing__(self, gram_size: int) -> np.ndarray:
        self[gram_size] = np.bincount(
            hash_to_slots(self._grams, gram_size), minlength=1 << SLOT_BITS
        ).astype(np.int32)
        return self[gram_size]

    def chance(self, gram_size: int) -> float:
        """Estimate the probability that a q-gram of median frequency occurs at another given position."""
        if gram_size not in self._chances:
            other_occurrences = (
                np.median(
                    self[gram_size].take(hash_to_slots(self._grams[::61], gram_size))
                )
                - 1
            )
            self._chances[gram_size] = other_occurrences / len(self._grams)
        return self._chances[gram_size]


def segment_count(length: int, max_edits: int, qgram_counts: QGramCounts) -> int:
    """Choose a segment count so that more segments survive the edits than an unrelated line matches by chance."""
    random_hits = (
        max_edits
        * max_edits
        * qgram_counts.chance(min(max(length // (max_edits + 1), 1), MAX_GRAM_CHARS))
    )
    # Beyond 25% extra segments, they become so short that hits grow faster than the segment count.
    return min(
        max_edits
        + min(int(3 + 3 * random_hits**0.5 + random_hits), max(3, max_edits // 4)),
        length,
    )


def select_rare_segments(
    texts: list[str], num_segments: int, qgram_counts: QGramCounts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions and keys of `num_segments` non-overlapping segments (columns) for lines of similar length.

    A key packs the q-gram size into its high bits and the hash slot into its low bits. Dynamic programming, vectorised
    across lines, finds the boundaries that minimise the total sampled frequency of the segments.
    """
    width = min(map(len, texts))
    line_indices = np.arange(len(texts))
    qgrams = pack_qgrams(texts, width)
    min_size = max(1, width // num_segments - 1)
    sizes = np.arange(min_size, width // num_segments + 3)
    gram_sizes = sizes.clip(max=MAX_GRAM_CHARS).astype(np.uint8)
    margin = int(sizes[-1]) + _DRIFT
    band_width = 2 * _DRIFT + 1
    costs = np.zeros((len(sizes), margin + width + margin, len(texts)), np.int32)
    # Search spans widen towards the middle of a line, so segments there cost more.
    weights = (
        2 + 16 * np.minimum(np.arange(width), np.arange(width)[::-1]) // width
    ).astype(np.int32)[:, None]
    max_cost = _UNREACHABLE // (2 * _CHOICES * num_segments)
    for chunk in cache_sized_slices(qgrams):
        transposed = np.ascontiguousarray(qgrams[chunk].T)
        for choice, size in enumerate(gram_sizes.tolist()):
            weighted_counts = np.minimum(
                weights * qgram_counts[size].take(hash_to_slots(transposed, size)),
                max_cost,
            )
            costs[choice, margin:-margin, chunk] = _CHOICES * weighted_counts + choice

    even_bounds = (np.arange(num_segments + 1) * width // num_segments).tolist()
    totals = np.full((band_width + 2 * len(sizes), len(texts)), _UNREACHABLE, np.int32)
    totals[len(sizes) + _DRIFT :][: _DRIFT + 1] = 0
    backpointers = np.empty((num_segments, band_width, len(texts)), np.uint8)
    for step in range(num_segments):
        best = None
        for choice, size in enumerate(sizes.tolist()):
            start = even_bounds[step + 1] - size
            row = start - even_bounds[step] + len(sizes)
            position = start - _DRIFT + margin
            total = (
                totals[row : row + band_width]
                + costs[choice, position : position + band_width]
            )
            best = total if best is None else np.minimum(best, total, out=best)
        backpointers[step] = best
        np.bitwise_and(best, -_CHOICES, out=totals[len(sizes) : -len(sizes)])

    positions = np.full((num_segments + 1, len(texts)), width, np.int32)
    choices = np.empty((num_segments, len(texts)), np.uint8)
    for step in reversed(range(num_segments)):
        choices[step] = (
            backpointers[
                step,
                positions[step + 1] + (_DRIFT - even_bounds[step + 1]),
                line_indices,
            ]
            & _CHOICES - 1
        )
        positions[step] = positions[step + 1] - min_size - choices[step]
    positions = positions[:-1].T
    gram_sizes = gram_sizes[choices.T]
    unused_bits = 8 * (MAX_GRAM_CHARS - gram_sizes)
    slots = hash_to_slots(
        qgrams[line_indices[:, None], positions] << unused_bits, MAX_GRAM_CHARS
    )
    return positions.astype(np.min_scalar_type(width)), gram_sizes.astype(
        np.int32
    ) << SLOT_BITS | slots.astype(np.int32)
