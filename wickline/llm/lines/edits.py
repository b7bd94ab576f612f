"""Exact checks for whether two lines are within a given character edit distance."""

from os.path import commonprefix

import numpy as np

from wickline.llm.support.text import to_code_points

# The top bit of each machine word is reserved for the carry, and the last alphabet symbol for padding.
_WORD_BITS, _LETTERS = 63, 64
_WORDS_IN_CACHE = 1 << 14

_SKIPS = sorted(
    ((left, right) for left in range(4) for right in range(4) if left or right), key=sum
)


def within_edits(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most `max_edits`. Cheap bounds short-circuit most cases."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    if _greedy_alignment_cost(left.split(" "), right.split(" ")) <= max_edits:
        return True
    # Strip the common prefix, then reverse both to strip the common suffix. Neither affects the distance.
    for _ in range(2):
        prefix_length = len(commonprefix((left, right)))
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return (
        max(len(left), len(right)) <= max_edits
        or edit_distance(left, right) <= max_edits
    )


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance with Myers' bit-parallel algorithm, storing DP columns as bit vectors."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    row_mask = (1 << len(left)) - 1
    vertical_pos, vertical_neg = row_mask, 0
    for char in right:
        matches = char_masks.get(char, 0) | vertical_neg
        diagonal_zero = (
            (matches & vertical_pos) + vertical_pos ^ vertical_pos
        ) | matches
        horizontal_pos = (
            vertical_neg | (diagonal_zero | vertical_pos) ^ row_mask
        ) << 1 | 1
        horizontal_neg = (vertical_pos & diagonal_zero) << 1
        vertical_pos = (
            horizontal_neg | (diagonal_zero | horizontal_pos) ^ row_mask
        ) & row_mask
        vertical_neg = horizontal_pos & diagonal_zero & row_mask
    return len(right) + vertical_pos.bit_count() - vertical_neg.bit_count()


def least_edits(
    lines: list[str],
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    prefix_length: int,
) -> np.ndarray:
    """Compute an edit distance lower bound for each pair of lines from their first `prefix_length` characters.

    Any alignment consumes one prefix before moving past the other, and costs one edit per character outside a common
    subsequence. The longest common subsequence (LCS) is computed bit-parallel, with each machine word lagging one
    character behind the word whose carry it needs.
    """
    num_words = -(-prefix_length // _WORD_BITS)
    lower_bounds = np.empty(len(left_indices), np.int64)
    batch_size = max(1, _WORDS_IN_CACHE // num_words)
    for start in range(0, len(left_indices), batch_size):
        batch = slice(start, start + batch_size)
        (texts, text_indices), (patterns, pattern_indices) = (
            _encode_prefixes(lines, side[batch], prefix_length)
            for side in (left_indices, right_indices)
        )
        table_offsets = _LETTERS * np.arange(num_words * patterns.shape[1]).reshape(
            num_words, -1
        )
        masks = np.zeros(_LETTERS * table_offsets.size, np.uint64)
        for bit in range(min(prefix_length, _WORD_BITS)):
            symbols = patterns[bit::_WORD_BITS]
            masks[table_offsets[: len(symbols)] + symbols] |= np.uint64(1 << bit)
        texts = np.pad(
            texts,
            ((num_words - 1, num_words - 1), (0, 0)),
            constant_values=_LETTERS - 1,
        ).take(text_indices, axis=1)
        table_offsets = table_offsets.take(pattern_indices, axis=1)
        word_mask = np.uint64((1 << _WORD_BITS) - 1)
        unmatched = np.full(table_offsets.shape, word_mask)
        carries = np.zeros(table_offsets.shape, np.uint64)
        for step in range(prefix_length + num_words - 1):
            matches = (
                masks.take(table_offsets + texts[step : step + num_words][::-1])
                & unmatched
            )
            sums = unmatched + matches + carries
            carries[1:] = sums[:-1] >> _WORD_BITS
            unmatched = sums & word_mask | unmatched ^ matches
        lower_bounds[batch] = prefix_length - np.bitwise_count(
            unmatched ^ word_mask
        ).sum(axis=0, dtype=np.int64)
    return lower_bounds


def _encode_prefixes(
    lines: list[str], indices: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded symbol column per distinct line, and the column of each index. Characters may share a symbol."""
    unique_indices, columns = np.unique(indices, return_inverse=True)
    code_points = to_code_points(
        "".join(
            lines[index][:prefix_length].ljust(prefix_length, "\n")
            for index in unique_indices
        )
    )
    return (code_points % (_LETTERS - 1)).astype(np.uint8).reshape(
        -1, prefix_length
    ).T, columns


def _greedy_alignment_cost(left: list[str], right: list[str]) -> int:
    """Compute an edit distance upper bound by replacing, at each mismatch, the fewest words that realign the lines."""

    def replacement_cost(old: list[str], new: list[str]) -> int:
        return max(len(old) + sum(map(len, old)), len(new) + sum(map(len, new)))

    cost = i = j = 0
    while i < len(left) and j < len(right):
        left_skip = right_skip = 1
        if left[i] != right[j]:
            realignments = (
                (a, b)
                for a, b in _SKIPS
                if left[i + a : i + a + 2] == right[j + b : j + b + 2]
            )
            left_skip, right_skip = next(realignments, (1, 1))
            cost += replacement_cost(left[i : i + left_skip], right[j : j + right_skip])
        i, j = i + left_skip, j + right_skip
    return cost + replacement_cost(left[i:], right[j:])
