"""Language-independent text features based on character, word and line statistics."""

import sys
import unicodedata
from functools import cache

import numpy as np

from wickline.llm.support.arrays import lengths_to_offsets, mix64, segment_ids, runs
from wickline.llm.support.text import (
    LINE_FEED,
    to_code_points,
    hash_spans,
    find_true_runs,
)

FEATURES = (
    "characters",
    "upper_case_share",
    "digit_share",
    "space_share",
    "stop_share",
    "punctuation_share",
    "symbol_share",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "wordless_token_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_trigram_share",
    "lines",
    "words_per_line",
    "finished_line_share",
    "distinct_line_share",
)

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _PUNCTUATION, _SYMBOL = _KINDS = range(7)


def extract_text_features(texts: list[str]) -> np.ndarray:
    """Compute one row of `FEATURES` per text, without truncation. Ratios with a zero denominator are 0."""
    n_texts = len(texts)
    text_lengths = np.array([len(text) for text in texts])
    codes = to_code_points("".join(f"{text}\n" for text in texts))
    char_classes = _build_char_class_table().take(codes)
    text_starts = lengths_to_offsets(text_lengths + 1)
    class_counts = np.bincount(
        segment_ids(text_lengths + 1) * len(_KINDS) + char_classes,
        minlength=n_texts * len(_KINDS),
    )
    class_counts = class_counts.reshape(n_texts, -1) - (np.array(_KINDS) == _SPACE)
    hash_input = (codes ^ codes >> 8).astype(np.uint8)

    word_starts, word_ends = find_true_runs(char_classes != _SPACE)
    words = _TextSegments(word_starts, text_starts)
    word_lengths = word_ends - word_starts
    word_hashes = hash_spans(hash_input, word_starts, word_ends)
    prev_hashes = words.shifted(word_hashes)
    distinct_word_share, top_word_share = words.variety(word_hashes)
    has_letter = np.minimum.reduceat(char_classes, word_starts) <= _UPPER

    line_starts, line_ends = find_true_runs(codes != LINE_FEED)
    lines = _TextSegments(line_starts, text_starts)
    return np.column_stack(
        (
            text_lengths,
            class_counts[:, _UPPER:] / np.maximum(text_lengths, 1)[:, None],
            words.mean(word_lengths),
            words.mean(word_lengths <= 3),
            words.mean(word_lengths > 20),
            words.mean(~has_letter),
            distinct_word_share,
            top_word_share,
            words.mean(word_hashes == prev_hashes),
            words.variety(
                word_hashes + mix64(prev_hashes + mix64(words.shifted(prev_hashes)))
            )[0],
            lines.counts,
            words.counts / np.maximum(lines.counts, 1),
            lines.mean(char_classes[line_ends - 1] == _STOP),
            lines.variety(hash_spans(hash_input, line_starts, line_ends))[0],
        )
    )


class _TextSegments:
    """Segments (words or lines) of a batch of texts, identified by their start offsets."""

    def __init__(self, starts: np.ndarray, text_starts: np.ndarray):
        self.counts = np.diff(np.searchsorted(starts, text_starts))
        self._texts = segment_ids(self.counts)

    def mean(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._texts, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def shifted(self, hashes: np.ndarray) -> np.ndarray:
        """Lag the hashes by one segment within each text, filling the first position with 0."""
        return np.roll(hashes, 1) * (np.diff(self._texts, prepend=-1) == 0)

    def variety(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per text, the ratio of distinct to total segments and the share of the most frequent segment."""
        run_starts, run_lengths = runs(
            np.sort(self._texts.astype(np.uint64) << 40 | hashes >> 24)
        )
        max_counts = np.zeros(len(self.counts), np.int64)
        np.maximum.at(max_counts, self._texts[run_starts], run_lengths)
        distinct_counts = np.bincount(
            self._texts[run_starts], minlength=len(self.counts)
        )
        return distinct_counts / np.maximum(self.counts, 1), max_counts / np.maximum(
            self.counts, 1
        )


@cache
def _build_char_class_table() -> np.ndarray:
    by_category = {
        "Lu": _UPPER,
        "Lt": _UPPER,
        "L": _LOWER,
        "M": _LOWER,
        "N": _DIGIT,
        "Z": _SPACE,
    }
    table = np.full(sys.maxunicode + 1, _SYMBOL, np.uint8)
    categories = (unicodedata.category(chr(code)) for code in range(0x40000))
    table[:0x40000] = [
        by_category.get(category, by_category.get(category[0], _SYMBOL))
        for category in categories
    ]
    for char_class, characters in (
        (_SPACE, "\t\n\v\f\r"),
        (_STOP, ".!?…。！？"),
        (_PUNCTUATION, ",;:'\"()-–—‘’“”«»，、"),
    ):
        table[to_code_points(characters)] = char_class
    return table
