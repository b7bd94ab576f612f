"""Viterbi search over a SentencePiece lattice, using max-plus algebra to combine results across chunks.

The state at a chunk boundary is the piece covering the preceding character; it may extend past the boundary. A chunk's
transfer matrix holds the best score from each entry state to each exit state. Max-plus multiplication is associative,
so a tree reduction of these matrices resolves every boundary state, after which the chunks are independent.
The same scan is used within a task for long runs with no segment boundary, such as "hahaha…".
"""

import sys
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from math import ceil, inf
from typing import NamedTuple

import numpy as np
import pandas as pd

from wickline.llm.pieces.vocabulary import Vocabulary
from wickline.llm.support.arrays import lengths_to_offsets
from wickline.llm.support.text import to_code_points

# Start and end offsets of a piece.
Span = tuple[int, int]

# A forward pass takes one step per character of its longest segment, so long segments are split into parts this size.
_PART_CHARS, _PARTS_PER_SWEEP = 128, 64

_SENTINEL_CHAR = chr(sys.maxunicode)


class Chunk(NamedTuple):
    """The span `text[start:end]`, with enough surrounding context in `text` to enumerate its boundary states."""

    text: str
    start: int
    end: int


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus matrix product, in which max replaces addition and addition replaces multiplication."""
    return (left[:, :, None] + right).max(axis=1)


def find_best_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the boundary states on the best path by tree-reducing the matrices, then resolving states top-down."""
    levels = [matrices]
    while len(children := levels[-1]) > 1:
        levels.append(
            [reduce(max_plus, children[i : i + 2]) for i in range(0, len(children), 2)]
        )
    (root,) = levels.pop()
    states = [int(state) for state in np.unravel_index(root.argmax(), root.shape)]
    for level in reversed(levels):
        parent_states, states = states, states[:1]
        for pair, (entry_state, exit_state) in enumerate(pairwise(parent_states)):
            if 2 * pair + 1 < len(level):
                states.append(
                    int(
                        (
                            level[2 * pair][entry_state]
                            + level[2 * pair + 1][:, exit_state]
                        ).argmax()
                    )
                )
            states.append(exit_state)
    return states


class _SegmentBatch(NamedTuple):
    """Per-character forward pass results for a batch of texts, each prefixed with a sentinel position (its origin).

    A segment is a span, typically a word, whose boundaries no piece crosses. Every path passes through them.
    """

    codes: np.ndarray
    origins: np.ndarray
    opens_segment: np.ndarray
    best_in_segment: np.ndarray
    last_piece: np.ndarray

    def best_so_far(self) -> np.ndarray:
        """Return each position's best score from the start of its text, accumulated across segments."""
        segment_scores = np.where(self.opens_segment[1:], self.best_in_segment, 0)
        prefix_sums = [
            np.append(0, scores[:-1]).cumsum()
            for scores in np.split(segment_scores, self.origins[1:])
        ]
        return np.concatenate(prefix_sums) + self.best_in_segment


class Lattice:
    """Viterbi search over normalised texts, vectorised across all segments and advancing one character per step."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        pieces = vocabulary.pieces
        self.longest_piece = max(map(len, pieces))
        self._numbers = {piece: index for index, piece in enumerate(pieces)}
        self._lengths = np.array([max(len(piece), 1) for piece in pieces], np.int32)

        # Build a trie of piece suffixes, traversed right to left from a given character.
        suffixes = sorted(
            {piece[start:] for piece in pieces for start in range(len(piece) + 1)},
            key=len,
        )
        nodes = {suffix: node for node, suffix in enumerate(suffixes)}
        longest = {}
        for suffix in suffixes:
            longest[suffix] = (
                self._numbers[suffix]
                if suffix in self._numbers
                else longest[suffix[1:]]
            )
        self._longest_at_node = np.array(list(longest.values()), np.int32)
        self._next_shorter = np.array(
            [longest[piece[1:]] for piece in pieces], np.int32
        )
        self._alphabet_size = sum(len(suffix) <= 1 for suffix in suffixes)
        self._letters = np.zeros(sys.maxunicode + 1, np.int32)
        self._letters[to_code_points("".join(suffixes[: self._alphabet_size]))] = range(
            1, self._alphabet_size
        )
        multi_char = suffixes[self._alphabet_size :]
        self._branches = pd.Index(
            [
                nodes[suffix[1:]] * self._alphabet_size + nodes[suffix[0]]
                for suffix in multi_char
            ]
        )

    def chunks(self, text: str, chunk_chars: int) -> list[Chunk]:
        """Split a text into evenly sized chunks, ignoring word and piece boundaries."""
        return self._split(Chunk(text, 0, len(text)), chunk_chars)

    def transfer_matrix(self, chunk: Chunk) -> np.ndarray:
        """Compute the best score from each entry state of a chunk to each exit state, up to an additive constant.

        Complete interior segments are skipped because they add the same score to every path.
        """
        text, start, end = chunk
        bounds = (
            np.flatnonzero(
                self._segment_openings(self._longest_pieces(*self._laid_out([text])))
            )
            - 1
        )
        bounds = bounds[
            (bounds >= start + self.longest_piece)
            & (bounds <= end - self.longest_piece)
        ].tolist()
        if bounds:
            shortened = text[: bounds[0]] + _SENTINEL_CHAR + text[bounds[-1] :]
            chunk = Chunk(shortened, start, end + len(shortened) - len(text))
        return reduce(max_plus, self._matrices(self._split(chunk, _PART_CHARS)))

    def backtrace(self, chunks: list[Chunk], states: list[int]) -> np.ndarray:
        """Return the best-path token ids for pieces starting in consecutive chunks, given their boundary states."""
        inner_texts, prev_pieces, exit_ids = [], [], []
        for (text, start, end), entry_state, exit_state in zip(
            chunks, states, states[1:]
        ):
            entry_span = slice(*self._states(text, start)[entry_state])
            exit_span = slice(*self._states(text, end)[exit_state])
            inner_texts.append(text[entry_span.stop : exit_span.start])
            prev_pieces.append(text[entry_span])
            last_code = to_code_points(text[exit_span][-1:])
            last_piece = np.full(len(last_code), self._numbers.get(text[exit_span], 0))
            exit_ids.append(self.vocabulary.token_ids(last_piece, last_code)[0])
        return np.concatenate(
            [
                ids
                for pair in zip(self.best_paths(inner_texts, prev_pieces), exit_ids)
                for ids in pair
            ]
        )

    def best_paths(
        self, texts: list[str], prev_pieces: list[str] | None = None
    ) -> list[np.ndarray]:
        """Return the best-path token ids for each text, optionally conditioned on a preceding piece."""
        prev_pieces = prev_pieces or [""] * len(texts)
        batch = self._sweep(texts, prev_pieces)
        is_piece_end = np.zeros(len(batch.codes), bool)
        cursors = np.flatnonzero(batch.opens_segment[1:])
        cursors = np.delete(cursors, np.searchsorted(cursors, batch.origins))
        is_scored = batch.best_in_segment.take(cursors) > -inf
        needs_scan = set(np.searchsorted(batch.origins, cursors[~is_scored]) - 1)
        cursors = cursors[is_scored]
        while len(cursors):
            is_piece_end[cursors] = True
            cursors = cursors - self._lengths.take(batch.last_piece.take(cursors))
            cursors = cursors.compress(~batch.opens_segment.take(cursors + 1))
        ends = np.flatnonzero(is_piece_end)
        ids, counts = self.vocabulary.token_ids(
            batch.last_piece.take(ends), batch.codes.take(ends)
        )
        paths = np.split(
            ids, lengths_to_offsets(counts)[np.searchsorted(ends, batch.origins[1:])]
        )
        return [
            self._scan(prev_pieces[i], texts[i]) if i in needs_scan else path
            for i, path in enumerate(paths)
        ]

    def _scan(self, prev_piece: str, text: str) -> np.ndarray:
        parts = self._split(
            Chunk(prev_piece + text, len(prev_piece), len(prev_piece) + len(text)),
            _PART_CHARS,
        )
        entry_state = self._states(parts[0].text, len(prev_piece)).index(
            (0, len(prev_piece))
        )
        first, *rest = self._matrices(parts)
        return self.backtrace(
            parts, [entry_state, *find_best_states([first[[entry_state]], *rest])[1:]]
        )

    def _split(self, chunk: Chunk, target_chars: int) -> list[Chunk]:
        length = chunk.end - chunk.start
        margin = self.longest_piece
        n_parts = max(1, ceil(length / max(target_chars, 2 * margin)))
        bounds = [chunk.start + length * i // n_parts for i in range(n_parts + 1)]
        offsets = [max(0, boundary - margin) for boundary in bounds]
        return [
            Chunk(chunk.text[offset : end + margin], start - offset, end - offset)
            for offset, start, end in zip(offsets, bounds, bounds[1:])
        ]

    def _matrices(self, parts: list[Chunk]) -> list[np.ndarray]:
        """Compute transfer matrices for short chunks, scoring each distinct chunk once per entry state."""
        unique_parts, matrices = list(dict.fromkeys(parts)), {}
        for i in range(0, len(unique_parts), _PARTS_PER_SWEEP):
            part_entries = [
                (part, self._states(part.text, part.start))
                for part in unique_parts[i : i + _PARTS_PER_SWEEP]
            ]
            inputs = [
                (part.text[end:], part.text[start:end])
                for part, entries in part_entries
                for start, end in entries
            ]
            batch = self._sweep(*zip(*inputs))
            prefixes = zip(
                *[
                    np.split(values, batch.origins[1:])
                    for values in (batch.best_so_far(), batch.last_piece)
                ]
            )
            matrices |= {
                part: self._matrix(part, entries, [next(prefixes) for _ in entries])
                for part, entries in part_entries
            }
        return [matrices[part] for part in parts]

    def _matrix(
        self,
        part: Chunk,
        entries: list[Span],
        prefixes: list[tuple[np.ndarray, np.ndarray]],
    ) -> np.ndarray:
        """Build a transfer matrix by extending the best paths from each entry state with each exit piece.

        For each entry state, `prefixes` holds the best score and last piece for every prefix of the text after it.
        """
        exits = self._states(part.text, part.end)
        offsets = np.array(
            [[start - entry_end for start, _ in exits] for _, entry_end in entries]
        )
        scores, prev_pieces = (
            np.array([values[idx] for values, idx in zip(arrays, offsets.clip(0))])
            for arrays in zip(*prefixes)
        )
        exit_pieces = np.tile(
            [self._numbers.get(part.text[start:end], 0) for start, end in exits],
            (len(entries), 1),
        )
        allowed = (offsets >= 0) & self.vocabulary.may_follow(
            prev_pieces.ravel(), exit_pieces.ravel()
        ).reshape(offsets.shape)
        return np.where(allowed, scores + self.vocabulary.scores[exit_pieces], -inf)

    def _states(self, text: str, boundary: int) -> list[Span]:
        if boundary == 0:
            return [(0, 0)]
        return [
            (start, end)
            for start in range(max(0, boundary - self.longest_piece), boundary)
            for end in range(boundary, min(start + self.longest_piece, len(text)) + 1)
            if end - start == 1 or text[start:end] in self._numbers
        ]

    def _sweep(self, texts: Sequence[str], prev_pieces: Sequence[str]) -> _SegmentBatch:
        """Run the Viterbi forward pass, finding the best path to each character from the start of its segment.

        Ties favour the longer last piece. Segments longer than one part plus its margins are left unscored.
        """
        codes, origins = self._laid_out(texts)
        longest = self._longest_pieces(codes, origins)
        is_segment_start = self._segment_openings(longest)
        best_scores = np.full(len(codes), -inf)
        last_pieces = np.zeros(len(codes), np.int32)
        entry_pieces = np.zeros(len(codes), np.int32)
        best_scores[origins] = 0
        last_pieces[origins] = entry_pieces[origins] = [
            self._numbers.get(piece, 0) for piece in prev_pieces
        ]

        bounds = np.flatnonzero(is_segment_start)
        should_score = (best_scores[bounds[:-1]] < 0) & (
            np.diff(bounds) <= _PART_CHARS + 3 * self.longest_piece
        )
        frontier, depth = bounds[:-1][should_score], 1
        while len(frontier):
            ends, pieces = frontier, longest.take(frontier)
            while len(ends):
                lengths = self._lengths.take(pieces)
                prev_ends = ends - lengths
                initial_idx = np.flatnonzero(lengths == depth)
                scores = best_scores.take(prev_ends)
                predecessors = last_pieces.take(prev_ends)
                scores[initial_idx], predecessors[initial_idx] = 0, entry_pieces.take(
                    prev_ends.take(initial_idx)
                )
                scores += self.vocabulary.scores.take(pieces)
                is_better = (
                    scores > best_scores.take(ends)
                ) & self.vocabulary.may_follow(predecessors, pieces)
                better_idx = np.flatnonzero(is_better)
                improved = ends.take(better_idx)
                best_scores[improved], last_pieces[improved] = scores.take(
                    better_idx
                ), pieces.take(better_idx)
                active_idx = np.flatnonzero(
                    (lengths > 1) & ~(is_better & self.vocabulary.has_one_path)
                )
                ends = ends.take(active_idx)
                pieces = self._next_shorter.take(pieces.take(active_idx))
            frontier = frontier.compress(~is_segment_start[1:].take(frontier)) + 1
            depth = depth + 1
        return _SegmentBatch(codes, origins, is_segment_start, best_scores, last_pieces)

    def _longest_pieces(self, codes: np.ndarray, origins: np.ndarray) -> np.ndarray:
        """Find the longest piece ending at each position. All other pieces ending there are suffixes of it."""
        char_ids = self._letters.take(codes)
        char_ids[origins] = 0
        longest = self._longest_at_node.take(char_ids)
        ends = np.arange(len(codes))
        nodes = char_ids.astype(np.int64)
        depth = 1
        while len(ends):
            branches = self._branches.get_indexer(
                nodes * self._alphabet_size + char_ids.take(ends - depth)
            )
            matched = np.flatnonzero(branches >= 0)
            ends = ends.take(matched)
            nodes = branches.take(matched) + self._alphabet_size
            depth = depth + 1
            longest[ends] = self._longest_at_node.take(nodes)
        return longest

    def _segment_openings(self, longest: np.ndarray) -> np.ndarray:
        """Return a mask of segment starts (positions whose left boundary no piece crosses), plus a trailing True."""
        positions = np.arange(len(longest), dtype=np.int32)
        earliest_start = np.minimum.accumulate(
            (positions - self._lengths.take(longest) + 1)[::-1]
        )[::-1]
        return np.append(earliest_start == positions, True)

    @staticmethod
    def _laid_out(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return (
            to_code_points("".join(f"\0{text}" for text in texts)),
            lengths_to_offsets([len(text) + 1 for text in texts])[:-1],
        )
