"""Exact edit similarity self-join on lines, using pigeonhole filtering.

The longer line of a pair is split into segments. An edit changes at most one segment, so after k edits all but k of
them appear unchanged in the other line, on one of k + 1 diagonals. Edit distance is computed only for pairs that reach
this count, with no false negatives. Lines are split into rare segments, which are looked up in an index of the shorter
lines, so most unrelated pairs are never compared. A fraction still match by chance, so the cost remains quadratic.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    pmod,
    sequence,
)

from wickline.llm.lines.cuts import (
    QGramCounts,
    pack_qgrams,
    select_rare_segments,
    segment_count,
)
from wickline.llm.lines.edits import least_edits, within_edits
from wickline.llm.lines.holders import (
    MAX_LINES,
    find_lines_with_segments,
    filter_by_segment_count,
)
from wickline.llm.support.arrays import lengths_to_offsets, runs, slice_by_weight
from wickline.llm.support.tasks import map_groups
from wickline.sources.tables import create_empty_df
from wickline.storage.scratch import materialize

# Maximum load per task, in characters. Each line adds a fixed overhead, which also bounds the number of comparisons.
MAX_TILE_LOAD = 32_000_000
_LOAD_PER_LINE = 100
_MIN_BLOCKS = 16
_MIN_TILES_PER_CORE = 8

_LINKS_SCHEMA = "line bigint, root bigint"

_LONGER_AT_ONCE = 2048
_LONGER_CHARS_AT_ONCE = 1 << 20
_SHORTER_AT_ONCE = MAX_LINES
_SHORTER_CHARS_AT_ONCE = 1 << 23
_PAIRS_PER_BATCH = 1 << 15
_MIN_PAIRS_TO_COUNT = 9

# Pairs that share this fraction of segments are so likely to match that lower bounds are not worth computing.
_LIKELY_MATCH_RATIO = 0.6
_OPENING_CHARS, _MIN_CROWD = 12, 32


def link_similar_lines(
    lines: DataFrame, similarity: float, max_load: int = MAX_TILE_LOAD
) -> DataFrame:
    """Return (line, root) links connecting all similar lines in a materialized table of distinct (line, wording) rows.

    Lines are range-partitioned into blocks by length, and two blocks form a tile if their lengths allow a match. Only
    one row per length is collected to the driver. Replication across all tiles is quadratic, so they run in batches of
    roughly the input size. Each batch's links are materialized, and its shuffle is freed, before the next starts.
    """
    lines = lines.withColumn("length", length("wording"))
    length_counts = sorted(lines.groupBy("length").count().collect())
    if not length_counts:
        return create_empty_df(lines.sparkSession, _LINKS_SCHEMA)
    lengths, counts = np.array(length_counts).T
    loads = counts * np.minimum(lengths + _LOAD_PER_LINE, max_load)
    offsets = lengths_to_offsets(loads)
    block_load = max(1, min(max_load // 2, int(offsets[-1]) // _MIN_BLOCKS))
    min_lengths = lengths - _edit_budgets(lengths, similarity)
    plan = {
        "length": lengths,
        "start": offsets[:-1],
        "load": loads,
        "first": offsets[np.searchsorted(lengths, min_lengths)] // block_load,
        "last": (offsets[np.searchsorted(min_lengths, lengths, "right")] - 1)
        // block_load,
    }
    with_blocks = lines.join(
        broadcast(lines.sparkSession.createDataFrame(pa.table(plan))), "length"
    )
    with_blocks = with_blocks.withColumn(
        "own", floor((col("start") + pmod("line", "load")) / block_load)
    )

    blocks = np.arange(plan["last"][-1] + 1)
    tile_counts = (
        blocks
        + 1
        - plan["first"][np.searchsorted(offsets, blocks * block_load, "right") - 1]
    )
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    batches = slice_by_weight(
        tile_counts, max(len(blocks) // 2, _MIN_TILES_PER_CORE * parallelism)
    )
    links = [
        _link_tile_batch(with_blocks, batch, int(tile_counts[batch].max()), similarity)
        for batch in batches
    ]
    return reduce(DataFrame.union, links)


def _link_tile_batch(
    lines: DataFrame, upper_blocks: slice, tiles_per_block: int, similarity: float
) -> DataFrame:
    """Compute and materialize the links for tiles whose upper block is in `upper_blocks`."""
    in_range = lines.filter(
        (col("own") < upper_blocks.stop) & (col("last") >= upper_blocks.start)
    )
    replicated = in_range.select(
        "line", "wording", "own", explode(sequence("first", "last")).alias("other")
    )
    tiles = replicated.withColumns(
        {"lower": least("own", "other"), "upper": greatest("own", "other")}
    )
    tiles = tiles.filter(
        col("upper").between(upper_blocks.start, upper_blocks.stop - 1)
    )
    # Tiles are CPU-heavy for their size, so each gets its own task. Long lines are slowest and are scheduled first.
    partition_id = (
        (upper_blocks.stop - 1 - col("upper")) * tiles_per_block
        + col("upper")
        - col("lower")
    )
    num_partitions = (upper_blocks.stop - upper_blocks.start) * tiles_per_block
    tiles = tiles.withColumn("task", partition_id.cast("int")).repartitionById(
        num_partitions, "task"
    )
    links = map_groups(
        tiles,
        ["task", "lower", "upper"],
        partial(_link_blocks, similarity),
        _LINKS_SCHEMA,
    )
    return materialize(links, "links")


def _edit_budgets(lengths: np.ndarray, similarity: float) -> np.ndarray:
    return ((1 - similarity) * lengths + 1e-9).astype(np.int64)


def _link_blocks(similarity: float, tile: pa.Table) -> dict:
    """Map each line to the minimum line hash of its cluster within the tile, skipping already connected pairs."""
    texts = tile["wording"].to_pylist()
    own_block = tile["own"].to_numpy()
    other_block = tile["other"].to_numpy()
    cluster_ids, clusters = np.arange(len(texts)), {}
    for line, candidates in _generate_candidates(
        texts,
        own_block >= other_block,
        own_block <= other_block,
        cluster_ids,
        similarity,
    ):
        max_edits = int(_edit_budgets(np.int64(len(texts[line])), similarity))
        while len(
            unlinked := np.flatnonzero(cluster_ids[candidates] != cluster_ids[line])
        ):
            candidate, candidates = candidates[unlinked[0]], candidates[unlinked[1:]]
            if within_edits(texts[line], texts[candidate], max_edits):
                small, large = sorted(
                    (
                        clusters.pop(cluster, [cluster])
                        for cluster in cluster_ids[[line, candidate]]
                    ),
                    key=len,
                )
                large += small
                cluster_ids[small], clusters[large[0]] = large[0], large
    ids = tile["line"].to_numpy()
    roots = ids.copy()
    for members in clusters.values():
        roots[members] = ids[members].min()
    return {"line": ids[ids != roots], "root": roots[ids != roots]}


def _generate_candidates(
    texts: list[str],
    in_upper: np.ndarray,
    in_lower: np.ndarray,
    cluster_ids: np.ndarray,
    similarity: float,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield lines with their candidates of equal or shorter length. No link between the two blocks is missed.

    The caller keeps `cluster_ids` up to date, so lower bounds are not computed for lines that are already connected.
    """
    lengths = np.array([len(text) for text in texts])
    order = np.lexsort((in_upper, lengths))
    ranks = np.argsort(order)
    max_edits = _edit_budgets(lengths, similarity)
    upper = order[in_upper[order]]
    lower = order[in_lower[order]]
    yield from _prefix_suffix_candidates(texts, order)
    candidates = (
        _shared_segment_candidates(texts, lengths, max_edits, *sides)
        for sides in _split_by_large_groups(upper, lower, cluster_ids, lengths)
    )
    for left, right, match_ratios in _batch_candidate_pairs(
        chain.from_iterable(candidates)
    ):
        is_candidate = (ranks[right] < ranks[left]) & (
            lengths[right] >= lengths[left] - max_edits[left]
        )
        yield from _group_pairs_by_line(
            left, right, is_candidate & (match_ratios >= _LIKELY_MATCH_RATIO)
        )
        is_candidate &= (match_ratios < _LIKELY_MATCH_RATIO) & (
            cluster_ids[left] != cluster_ids[right]
        )
        # Prefixes rule out most pairs. Pairs whose prefixes share a phrase need a second pass over the full lines.
        for prefix_lengths in (9 * max_edits[left] // 4 + 8, lengths[left]):
            pending = np.flatnonzero(is_candidate)
            pending = pending[np.argsort(prefix_lengths[pending], kind="stable")]
            for batch in (
                pending[part]
                for part in _slice_by_length(
                    prefix_lengths[pending], 8, _PAIRS_PER_BATCH, 1 << 24
                )
            ):
                lower_bounds = least_edits(
                    texts, left[batch], right[batch], int(prefix_lengths[batch[-1]])
                )
                is_candidate[batch] = lower_bounds <= max_edits[left[batch]]
        yield from _group_pairs_by_line(left, right, is_candidate)


def _prefix_suffix_candidates(
    texts: list[str], order: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield likely matches from large prefix or suffix buckets, to identify large clusters before the main search."""
    for affix in (slice(_OPENING_CHARS), slice(-_OPENING_CHARS, None)):
        buckets = defaultdict(list)
        for line in order.tolist():
            buckets[texts[line][affix]].append(line)
        for bucket in (
            bucket for bucket in buckets.values() if len(bucket) >= _MIN_CROWD
        ):
            pivot = len(bucket) // 2
            pivot_words = set(texts[bucket[pivot]].split())
            for index, line in enumerate(bucket):
                if len(
                    pivot_words.intersection(texts[line].split())
                ) >= _LIKELY_MATCH_RATIO * len(pivot_words):
                    yield bucket[max(index, pivot)], np.array(
                        [bucket[min(index, pivot)]]
                    )


def _split_by_large_groups(
    upper: np.ndarray, lower: np.ndarray, cluster_ids: np.ndarray, lengths: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pair upper lines with lower lines to search. Large clusters skip their own lines, which match every segment."""
    cluster_chars = np.bincount(cluster_ids[upper], lengths[upper], len(lengths))
    self_join_costs = cluster_chars * np.bincount(
        cluster_ids[lower], minlength=len(lengths)
    )
    large_clusters = np.flatnonzero(self_join_costs > _MIN_CROWD * lengths.sum())
    sides = [
        (upper[cluster_ids[upper] == cluster], lower[cluster_ids[lower] != cluster])
        for cluster in large_clusters
    ]
    return [*sides, (upper[~np.isin(cluster_ids[upper], large_clusters)], lower)]


def _shared_segment_candidates(
    texts: list[str],
    lengths: np.ndarray,
    max_edits: np.ndarray,
    upper: np.ndarray,
    lower: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (upper line, lower lines matching enough segments, match ratios). Both sides must be sorted by length."""
    batches = [
        upper[part]
        for part in _slice_by_length(
            lengths[upper], 32, _LONGER_AT_ONCE, _LONGER_CHARS_AT_ONCE
        )
    ]
    qgram_counts = QGramCounts([texts[line] for line in lower])
    num_segments = [
        segment_count(int(lengths[batch[0]]), int(max_edits[batch[-1]]), qgram_counts)
        for batch in batches
    ]
    offsets = lengths_to_offsets(
        [len(batch) * count for batch, count in zip(batches, num_segments)]
    )
    min_lengths = lengths - max_edits
    positions = {}
    keys = np.empty(offsets[-1], np.int32)

    def search(
        batch_ids: list[int], shorter: np.ndarray, low: int, high: int
    ) -> Iterator[tuple]:
        probe_keys = keys[offsets[batch_ids[0]] : offsets[batch_ids[-1] + 1]]
        spans = np.empty((2, len(probe_keys)), np.int32)
        spans_by_batch = dict(
            zip(
                batch_ids,
                np.split(spans, offsets[batch_ids][1:] - offsets[batch_ids[0]], axis=1),
            )
        )
        for n, batch_spans in spans_by_batch.items():
            if n not in positions:
                positions[n], batch_keys = select_rare_segments(
                    [texts[line] for line in batches[n]], num_segments[n], qgram_counts
                )
                keys[offsets[n] : offsets[n + 1]] = batch_keys.ravel()
            batch_spans[:] = _compute_search_spans(
                positions[n], lengths[batches[n]], max_edits[batches[n]], low, high
            ).reshape(2, -1)
        matches = find_lines_with_segments(
            pack_qgrams([texts[line] for line in shorter], high), probe_keys, spans
        )
        for n, batch_spans in spans_by_batch.items():
            required_hits = num_segments[n] - max_edits[batches[n]]
            for row, candidates, hit_counts in filter_by_segment_count(
                matches,
                batch_spans.reshape(2, -1, num_segments[n]),
                required_hits,
                len(shorter),
            ):
                yield batches[n][row], shorter[candidates], hit_counts / num_segments[n]

    for chunk in _slice_by_length(
        lengths[lower], 8, _SHORTER_AT_ONCE, _SHORTER_CHARS_AT_ONCE
    ):
        shorter = lower[chunk]
        low, high = lengths[shorter[[0, -1]]].tolist()
        batch_ids = [
            n
            for n, batch in enumerate(batches)
            if min_lengths[batch[0]] <= high and lengths[batch[-1]] >= low
        ]
        if sum(len(batches[n]) for n in batch_ids) * len(shorter) < _MIN_PAIRS_TO_COUNT:
            yield from (
                (line, shorter, np.ones(len(shorter)))
                for n in batch_ids
                for line in batches[n]
            )
        elif batch_ids:
            yield from search(batch_ids, shorter, low, high)


def _batch_candidate_pairs(
    candidate_rows: Iterator[tuple[int, np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Collect (line, candidates, match ratios) rows into columnar batches large enough for vectorised processing."""
    while True:
        rows, num_pairs = [], 0
        while num_pairs < _PAIRS_PER_BATCH and (row := next(candidate_rows, None)):
            rows.append(row)
            num_pairs += len(row[1])
        if not rows:
            return
        lines, candidates, match_ratios = zip(*rows)
        yield np.repeat(lines, list(map(len, candidates))), np.concatenate(
            candidates
        ), np.concatenate(match_ratios)


def _group_pairs_by_line(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    left, right = left[mask], right[mask]
    return (
        (left[start], right[start : start + count]) for start, count in zip(*runs(left))
    )


def _slice_by_length(
    lengths: np.ndarray, spread_divisor: int, max_lines: int, max_chars: int
) -> Iterator[slice]:
    """Split ascending lengths into size-bounded slices, each with a relative spread of at most 1 / `spread_divisor`."""
    start = 0
    while start < len(lengths):
        end = int(
            np.searchsorted(
                lengths, lengths[start] + lengths[start] // spread_divisor, "right"
            )
        )
        num_slices = -(
            (start - end) // max(1, min(max_lines, max_chars // int(lengths[end - 1])))
        )
        end = start - (start - end) // num_slices
        yield slice(start, end)
        start = end


def _compute_search_spans(
    positions: np.ndarray,
    lengths: np.ndarray,
    max_edits: np.ndarray,
    low: int,
    high: int,
) -> np.ndarray:
    """Return search starts and stops (rows) for the segments at `positions` in lines of `low` to `high` characters.

    Shifting a segment costs edits, and aligning the line ends afterwards costs more. The number of segments passed
    minus the edits used rises from zero to the required count, in steps of one and only at unchanged segments. Segments
    that set a new maximum have no more edits than segments on either side, which narrows the spans near the line ends.
    """
    num_before = np.arange(positions.shape[1])
    lengths = lengths[:, None]
    max_edits = max_edits[:, None]
    min_gap = np.maximum(lengths - high, 0)
    max_gap = np.minimum(lengths - low, max_edits)
    max_right_shift = np.minimum(
        np.minimum(num_before, num_before[::-1] - min_gap), (max_edits - min_gap) // 2
    )
    max_left_shift = np.minimum(
        np.minimum(num_before, num_before[::-1] + max_gap), (max_edits + max_gap) // 2
    )
    starts = (positions - max_left_shift).clip(0, high)
    return np.stack([starts, (positions + max_right_shift + 1).clip(starts, high)])
