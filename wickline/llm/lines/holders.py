"""Positional inverted index for finding lines that contain a segment, and filtering them by match count."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from wickline.llm.lines.cuts import (
    MAX_GRAM_CHARS,
    SLOT_BITS,
    cache_sized_slices,
    hash_to_slots,
)
from wickline.llm.support.arrays import (
    lengths_to_offsets,
    distinct,
    concat_ranges,
    runs,
    slice_by_weight,
)

# A posting packs a hash slot, a position and a line index into one integer.
_LINE_BITS, _SLOT_SHIFT = 16, 63 - SLOT_BITS
MAX_LINES = 1 << _LINE_BITS
_POSITION_MASK = (1 << _SLOT_SHIFT) - MAX_LINES

_LOOKUPS_PER_BATCH = _HITS_AT_ONCE = 1 << 18
_GROUP, _MAX_HITS_PER_LINE = 8, 8
_MIN_SEGMENTS_TO_RECOUNT = 256


def find_lines_with_segments(
    qgrams: np.ndarray, keys: np.ndarray, spans: np.ndarray
) -> np.ndarray:
    """Return line indices (rows of `qgrams`), with the matches for each segment stored contiguously.

    `spans` has a row of starts and a row of stops. On input it gives the positions to search for each segment in
    `keys`. It is overwritten in place with the range of that segment's matches in the result.
    """
    matches = bytearray()
    for gram_size in range(1, MAX_GRAM_CHARS + 1):
        segments = np.flatnonzero(keys >> SLOT_BITS == gram_size)
        segments |= (keys[segments] % (1 << SLOT_BITS)).astype(np.int64) << _SLOT_SHIFT
        segments.sort()
        for start in range(0, len(segments), _LOOKUPS_PER_BATCH):
            slots, indices = np.divmod(
                segments[start : start + _LOOKUPS_PER_BATCH], 1 << _SLOT_SHIFT
            )
            lines, ranges = _look_up_postings(
                _build_postings(qgrams, gram_size, slots),
                slots,
                spans.take(indices, axis=1),
                len(qgrams),
            )
            spans[:, indices] = ranges + len(matches) // lines.itemsize
            matches += lines.data
    matches += bytes(-len(matches) % (2 * _GROUP))
    return np.frombuffer(matches, np.uint16)


def filter_by_segment_count(
    matches: np.ndarray, spans: np.ndarray, required_hits: np.ndarray, num_lines: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (row, candidate lines, hit counts) for the lines that match the required number of a row's segments.

    `spans` gives each segment's start and stop offsets in `matches`. Long ranges are fetched in whole fixed-size
    groups, which is faster and only adds false positives.
    """
    group_size = next(
        (
            size
            for size in (_GROUP, _GROUP // 2)
            if (spans[1] - spans[0]).mean() >= 6 * size
        ),
        1,
    )
    groups = matches.reshape(-1, group_size)
    starts = spans[0] // group_size
    group_counts = np.where(spans[0] < spans[1], -(-spans[1] // group_size) - starts, 0)
    hits_per_row = group_size * group_counts.sum(axis=1)
    for batch in slice_by_weight(hits_per_row, _HITS_AT_ONCE):
        batch_hits = groups.take(
            concat_ranges(starts[batch].ravel(), group_counts[batch].ravel()), axis=0
        ).ravel()
        for row, (start, end) in enumerate(
            pairwise(lengths_to_offsets(hits_per_row[batch]).tolist()), batch.start
        ):
            hits = batch_hits[start:end]
            min_hits = int(required_hits[row])
            candidates, hit_counts = _lines_with_min_hits(hits, min_hits, num_lines)
            if len(candidates) and group_counts.shape[1] >= _MIN_SEGMENTS_TO_RECOUNT:
                # Deduplicate and recount: long lines have wide spans, so a segment often hits the same line repeatedly.
                is_candidate = np.zeros(num_lines, bool)
                is_candidate[candidates] = True
                hit_indices = np.flatnonzero(is_candidate.take(hits))
                segments = (
                    group_counts[row]
                    .cumsum()
                    .searchsorted(hit_indices // group_size, "right")
                )
                candidates, hit_counts = _lines_with_min_hits(
                    distinct(segments << _LINE_BITS | hits[hit_indices]) % MAX_LINES,
                    min_hits,
                    num_lines,
                )
            if len(candidates):
                yield row, candidates, hit_counts


def _lines_with_min_hits(
    hits: np.ndarray, min_hits: int, num_lines: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return lines with at least `min_hits` hits, and their counts. Sort sparse hits to avoid a counter per line."""
    if min_hits > 1 and 8 * len(hits) < num_lines:
        hits = np.sort(hits, kind="stable")
        candidates = hits[min_hits - 1 :][hits[min_hits - 1 :] == hits[: 1 - min_hits]]
        if not len(candidates):
            return candidates, candidates
        candidates = distinct(candidates)
        return candidates, hits.searchsorted(candidates, "right") - hits.searchsorted(
            candidates
        )
    hit_counts = np.bincount(hits, minlength=num_lines)
    candidates = (hit_counts >= min_hits).nonzero()[0]
    return candidates, hit_counts[candidates]


def _build_postings(
    qgrams: np.ndarray, gram_size: int, slots: np.ndarray
) -> np.ndarray:
    """Build sorted postings for the q-grams whose first `gram_size` characters hash to one of `slots`."""
    slot_mask = np.zeros(1 << SLOT_BITS, bool)
    slot_mask[slots] = True
    postings = np.empty(qgrams.size, np.int64)
    count = 0
    chunks = cache_sized_slices(qgrams)
    locations = (
        np.arange(qgrams.shape[1]) << _LINE_BITS | np.arange(chunks[0].stop)[:, None]
    )
    for chunk in chunks:
        chunk_slots = hash_to_slots(qgrams[chunk], gram_size)
        matches = np.flatnonzero(slot_mask.take(chunk_slots))
        postings[count : count + len(matches)] = (
            chunk_slots.take(matches) << _SLOT_SHIFT
            | locations.take(matches) + chunk.start
        )
        count += len(matches)
    postings[:count].sort()
    return postings[:count]


def _look_up_postings(
    postings: np.ndarray, slots: np.ndarray, spans: np.ndarray, num_lines: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the postings' line indices, and the start and stop offsets for each slot and span.

    A repetitive line can match a segment throughout its span. Segments with too many hits instead get the distinct
    lines that contain them at any position, which bounds the hits per segment.
    """
    slots = slots << _SLOT_SHIFT
    ranges = np.stack(
        [
            postings.searchsorted(slots | bounds.astype(np.int64) << _LINE_BITS)
            for bounds in spans
        ]
    )
    parts = [postings.astype(np.uint16)]
    offset = len(postings)
    hot_segments = np.flatnonzero(
        ranges[1] - ranges[0] > _MAX_HITS_PER_LINE * num_lines
    )
    for start, count in zip(*runs(slots[hot_segments])):
        slot = slots[hot_segments[start]]
        parts.append(
            distinct(
                parts[0][slice(*postings.searchsorted([slot, slot | _POSITION_MASK]))]
            )
        )
        ranges[:, hot_segments[start : start + count]] = [
            [offset],
            [offset + len(parts[-1])],
        ]
        offset += len(parts[-1])
    return np.concatenate(parts) if len(hot_segments) else parts[0], ranges
