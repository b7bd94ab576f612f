"""SimHash line fingerprints: 512 bits in 16 blocks, each bit a majority vote of the line's distinct words.

By the pigeonhole principle, fingerprints with a Hamming distance below 16 share a block. Changing one word in ten would
flip about 70 bits of a standard SimHash, spread across all blocks. Here each word contributes to only half of the
blocks, so an edit affects some blocks and leaves others unchanged. A block with too few contributing words to
distinguish lines falls back to using all words.
"""

import numpy as np

from wickline.llm.support.arrays import (
    lengths_to_offsets,
    distinct,
    mix64,
    segment_ids,
    concat_ranges,
    runs,
)
from wickline.llm.support.text import SPACE, hash_spans, find_true_runs

BLOCKS = 16

_MIN_WORD_BYTES = 20

# Bit counts are packed into the nibbles of an integer, so words are summed in groups of at most 15 to avoid overflow.
_WORDS_PER_GROUP = 15
_LOW_BIT_OF_EACH_NIBBLE = np.uint32(0x11111111)
_LOW_NIBBLES = np.uint8(0x0F)

# Each block rehashes words with its own odd multiplier.
_MULTIPLIERS = mix64(np.arange(BLOCKS)).astype(np.uint32) | 1


def compute_fingerprints(lines: list[bytes]) -> np.ndarray:
    """Return a row of 32-bit blocks for each normalised line. Lines must be non-empty."""
    hashes, lengths, group_counts = _hash_distinct_words(lines)
    group_offsets = lengths_to_offsets(group_counts)[:-1]
    group_to_line = segment_ids(group_counts)
    word_hashes = hashes.astype(np.uint32)
    block_masks = (hashes >> 48).astype(np.uint16)
    is_word = lengths > 0

    bit_counts = np.empty((len(group_to_line), BLOCKS, 4), np.uint32)
    word_counts = np.empty((len(lines), BLOCKS, 1), np.int32)
    for block, multiplier in enumerate(_MULTIPLIERS):
        in_block = block_masks & 1 << block > 0
        word_bytes = np.add.reduceat(
            (lengths * in_block).sum(axis=0, dtype=np.int16), group_offsets
        )
        in_block = (in_block | (word_bytes < _MIN_WORD_BYTES)[group_to_line]) & is_word
        word_counts[:, block, 0] = np.add.reduceat(
            in_block.sum(axis=0, dtype=np.int8), group_offsets
        )
        block_hashes = word_hashes * multiplier
        block_hashes ^= block_hashes >> 16
        block_hashes *= multiplier
        block_hashes *= in_block
        for bit in range(4):
            bit_counts[:, block, bit] = (
                block_hashes >> bit & _LOW_BIT_OF_EACH_NIBBLE
            ).sum(axis=0, dtype=np.uint32)
    nibbles = np.concatenate(
        (bit_counts.view(np.uint8) & _LOW_NIBBLES, bit_counts.view(np.uint8) >> 4),
        axis=2,
    )
    return (
        np.packbits(_sum_per_line(nibbles, group_counts) > word_counts // 2)
        .view(np.uint32)
        .reshape(-1, BLOCKS)
    )


def _hash_distinct_words(
    lines: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes and lengths (one column per group, padded with length 0) and each line's group count."""
    data = np.frombuffer(b"\n".join(lines), np.uint8)
    starts, ends = find_true_runs(data > SPACE)
    line_starts = lengths_to_offsets([len(line) + 1 for line in lines])
    line_indices = segment_ids(np.diff(np.searchsorted(starts, line_starts))).view(
        np.uint64
    )
    # Pack each word's line index, hash and length into one integer so a single sort deduplicates words per line.
    lengths = np.minimum(ends - starts, 31).view(np.uint64)
    packed = distinct(
        line_indices << 32 | hash_spans(data, starts, ends) & 0xFFFFFFE0 | lengths
    )
    word_counts = runs(packed >> 32)[1]
    group_counts = -(-word_counts // _WORDS_PER_GROUP)
    padded = np.zeros(_WORDS_PER_GROUP * group_counts.sum(), np.uint64)
    padded[
        concat_ranges(
            _WORDS_PER_GROUP * lengths_to_offsets(group_counts)[:-1], word_counts
        )
    ] = (packed & 0xFFFFFFFF)
    columns = padded.reshape(-1, _WORDS_PER_GROUP).T.copy()
    return mix64(columns), (columns & 31).astype(np.int16), group_counts


def _sum_per_line(counts: np.ndarray, group_counts: np.ndarray) -> np.ndarray:
    """Sum `counts` over each line's groups, vectorised across lines with the same number of groups."""
    sums = np.empty((len(group_counts), *counts.shape[1:]), np.int32)
    offsets = lengths_to_offsets(group_counts)
    for num_groups in distinct(group_counts):
        lines = np.flatnonzero(group_counts == num_groups)
        sums[lines] = counts[np.arange(num_groups)[:, None] + offsets[lines]].sum(
            axis=0, dtype=np.int32
        )
    return sums
