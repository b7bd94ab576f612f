"""Approximate passage search using the q-gram lemma (Jokinen and Ukkonen, 1991) and banded alignment.

An occurrence of an m-character passage with k edits shares at least m - q + 1 - kq q-grams with the passage, and they
lie on at most k + 1 adjacent diagonals. Shared q-grams are therefore counted in half-overlapping bands of diagonals,
and only the bands that reach that threshold are aligned. The filter has no false negatives.

An edit affects at most one of a passage's m // q disjoint q-grams. These produce q times fewer hits, so they serve as a
prefilter: overlapping q-grams are counted only in regions of text that match all but at most k of the disjoint ones.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wickline.llm.support.arrays import (
    lengths_to_offsets,
    distinct,
    segment_ids,
    concat_ranges,
    runs,
    is_run_start,
)
from wickline.llm.support.text import to_code_points, pack_leading_bytes, normalise

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_HITS_AT_ONCE = 1 << 20
_MAX_ALIGNMENTS_PER_BATCH = 2048
_ROWS_PER_BATCH = 12


class Match(NamedTuple):
    """An occurrence of a passage in a text, both identified by index, with its span in the original text."""

    text: int
    passage: int
    start: int
    end: int
    edits: int


class _QGramTable:
    """A hash table of every `step`-th q-gram in the passages, with the minimum hits required to match each passage."""

    def __init__(
        self,
        slots: np.ndarray,
        slot_bits: int,
        counts: np.ndarray,
        step: int,
        required: np.ndarray,
    ):
        order = np.argsort(slots)
        self.slot_bounds = lengths_to_offsets(
            np.bincount(slots, minlength=1 << slot_bits)
        ).astype(np.int32)
        self.slot_is_used = np.diff(self.slot_bounds) > 0
        self.passages = segment_ids(counts)[order].astype(np.int32)
        self.offsets = (step * concat_ranges(0, counts))[order].astype(np.int32)
        self.required = required


class PassageIndex:
    """An inverted q-gram index over normalised passages, each with its own maximum edit distance."""

    def __init__(self, passages: list[str], max_edits: np.ndarray):
        self.lengths = np.array([len(passage) for passage in passages])
        self.budgets = max_edits
        # Longer q-grams rarely match by chance, but the threshold must remain a meaningful fraction of every passage.
        self.q = next(
            (
                q
                for q in range(8, 1, -1)
                if (self._bound(q) >= np.maximum(self.lengths // 8, 1)).all()
            ),
            1,
        )
        self.stride = max(int(max_edits.max()), 1)

        self._codes, self._starts = (
            to_code_points("".join(passages)),
            lengths_to_offsets(self.lengths)[:-1],
        )
        self._slot_bits = min(
            int((self.lengths - self.q + 1).sum()).bit_length() + 5, 22
        )
        self._disjoint = self._grams(self.q, self.lengths // self.q - max_edits)
        self._overlapping = self._grams(1, self._bound(self.q))

    def search(self, texts: list[str]) -> list[Match]:
        """Return the match with the fewest edits per text and passage, breaking ties by earliest position."""
        # Pad between texts by one band width so that no band contains occurrences from two texts.
        gap = 2 * self.stride
        text_starts = lengths_to_offsets([len(text) + gap for text in texts])
        separators = concat_ranges(text_starts[1:] - gap, np.full(len(texts), gap))
        codes, origins = normalise(
            to_code_points("".join(text + "\n" * gap for text in texts)), separators
        )
        best_matches: dict[tuple[int, int], Match] = {}
        for passage, first, last, edits in self._occurrences(codes):
            text = (
                int(np.searchsorted(text_starts, origins[(first + last) // 2], "right"))
                - 1
            )
            start, end = np.clip(
                origins[[first, last]] + (0, 1) - text_starts[text], 0, len(texts[text])
            ).tolist()
            current_best = best_matches.get((text, passage))
            if not current_best or (edits, start) < (
                current_best.edits,
                current_best.start,
            ):
                best_matches[text, passage] = Match(text, passage, start, end, edits)
        return list(best_matches.values())

    def candidate_bands(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passages and first diagonals of all bands (two strides wide) that meet the q-gram threshold."""
        slots = self._slots(codes)
        max_span = int(self.lengths.max()) + 2 * self.stride
        is_candidate = np.zeros(len(codes), bool)
        positions = np.flatnonzero(self._disjoint.slot_is_used.take(slots))
        for _, diagonals in self._bands(self._disjoint, slots, positions, max_span):
            for diagonal in distinct(diagonals).tolist():
                is_candidate[max(diagonal, 0) : diagonal + max_span] = True
        positions = np.flatnonzero(is_candidate)
        return self._bands(
            self._overlapping,
            slots,
            positions[self._overlapping.slot_is_used[slots[positions]]],
            max_span,
        )

    def _grams(self, step: int, required: np.ndarray) -> _QGramTable:
        counts = (self.lengths - self.q) // step + 1
        positions = np.repeat(self._starts, counts) + step * concat_ranges(0, counts)
        return _QGramTable(
            self._slots(self._codes)[positions], self._slot_bits, counts, step, required
        )

    def _bands(
        self,
        grams: _QGramTable,
        slots: np.ndarray,
        positions: np.ndarray,
        max_span: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        slot_starts = grams.slot_bounds[slots[positions]]
        counts = grams.slot_bounds[slots[positions] + 1] - slot_starts
        hit_offsets, start = lengths_to_offsets(counts), 0
        while start < len(positions):
            # Repetitive text has many hits per character, so process them in chunks that overlap by a whole band.
            end = max(
                start + 1,
                int(
                    np.searchsorted(
                        hit_offsets, hit_offsets[start] + _MAX_HITS_AT_ONCE, "right"
                    )
                )
                - 1,
            )
            chunk = slice(
                start, np.searchsorted(positions, positions[end - 1] + max_span)
            )
            entries = concat_ranges(slot_starts[chunk], counts[chunk])
            yield self._full_bands(
                grams, np.repeat(positions[chunk], counts[chunk]), entries, max_span
            )
            start = end

    def _bound(self, q: int) -> np.ndarray:
        return self.lengths - q + 1 - self.budgets * q

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash the q-gram at every position. Collisions only add false positives, which alignment then rejects."""
        grams = pack_leading_bytes(
            (codes ^ codes >> 8).astype(np.uint8), slice(0, len(codes)), self.q
        )
        return (grams * _HASH_MULTIPLIER >> np.uint64(64 - self._slot_bits)).view(
            np.int64
        )

    def _full_bands(
        self,
        grams: _QGramTable,
        positions: np.ndarray,
        entries: np.ndarray,
        max_span: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count hits per stride of diagonals and return the bands that meet the threshold.

        A band is two consecutive strides, either of which may have no hits.
        """
        strides = (positions - grams.offsets[entries] + max_span) // self.stride
        keys = np.sort(grams.passages[entries].astype(np.int64) << 32 | strides)
        starts, hits = runs(keys)
        keys = keys[starts]
        required = grams.required[keys >> 32]
        band_hits = hits.copy()
        band_hits[:-1] += hits[1:] * (np.diff(keys) == 1)
        bands = np.sort(
            np.concatenate((keys[band_hits >= required], keys[hits >= required] - 1))
        )
        bands = bands[is_run_start(bands)]
        return bands >> 32, (bands & 0xFFFFFFFF) * self.stride - max_span

    def _occurrences(self, codes: np.ndarray) -> Iterator[list[int]]:
        for passages, diagonals in self.candidate_bands(codes):
            for start in range(0, len(passages), _MAX_ALIGNMENTS_PER_BATCH):
                batch = slice(start, start + _MAX_ALIGNMENTS_PER_BATCH)
                yield from self._align(
                    codes, passages[batch], diagonals[batch]
                ).tolist()

    def _align(
        self, codes: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return rows of (passage, first position, last position, edits) for the bands that match their passage.

        The alignment is vectorised across bands, one passage character at a time. Each cell is encoded as
        edits * band width + starting diagonal, so taking the minimum also propagates the start of the alignment.
        Edit distance never decreases from row to row, so bands that exceed their maximum are pruned every few rows.
        """
        width = 2 * self.stride
        lengths = self.lengths[passages]
        max_edits = self.budgets[passages]
        band_offsets = np.arange(width, dtype=np.int32)[:, None]
        active = np.arange(len(passages))
        cells = np.tile(band_offsets, len(passages))
        final_cells = cells + np.int32(width * (max_edits.max() + 1))
        shifts = [1 << power for power in range((width - 1).bit_length())]
        first_row = 0
        while len(active):
            rows = np.arange(first_row, first_row + _ROWS_PER_BATCH)
            last_rows = lengths[active] - 1 - first_row
            passage_codes = self._codes.take(
                self._starts[passages[active]] + rows[:, None], mode="clip"
            )
            positions = (
                diagonals[active] + np.arange(first_row, rows[-1] + width)[:, None]
            )
            text_codes = np.where(positions >= 0, codes.take(positions, mode="clip"), 0)
            for row in range(_ROWS_PER_BATCH):
                previous = cells
                cells = cells + np.int32(width) * (
                    text_codes[row : row + width] != passage_codes[row]
                )
                np.minimum(cells[:-1], previous[1:] + width, out=cells[:-1])
                for shift in shifts:
                    np.minimum(
                        cells[shift:], cells[:-shift] + shift * width, out=cells[shift:]
                    )
                if len(finished := np.flatnonzero(last_rows == row)):
                    final_cells[:, active[finished]] = cells[:, finished]
            is_active = (last_rows >= _ROWS_PER_BATCH) & (
                cells.min(axis=0) // width <= max_edits[active]
            )
            active = active[is_active]
            cells = cells.compress(is_active, axis=1)
            first_row = first_row + _ROWS_PER_BATCH
        edits, start_offsets = np.divmod(final_cells.min(axis=0), width)
        span = np.clip(
            diagonals + [start_offsets, final_cells.argmin(axis=0) + lengths - 1],
            0,
            len(codes) - 1,
        )
        return np.column_stack((passages, *span, edits))[edits <= max_edits]
