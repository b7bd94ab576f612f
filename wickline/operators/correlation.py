"""Exact pairwise Pearson correlations within a group of series, without materialising a row per pair.

A group's members are hash-partitioned into tiles of bounded size. Each tile pair is one unit of work: a few matrix
products yield all its correlations, each over the days on which the two series overlap. A task emits only the pairs
that the caller selects, so a group of any size is distributed across the cluster with bounded memory per task.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from wickline.operators.matrices import align_to_calendar, register_pickle_by_value
from wickline.storage.scratch import materialize

TILE_MEMBERS = 1000

# Below this ratio of centred to raw sum of squares over the overlapping days, cancellation loses too much precision.
_WELL_CONDITIONED = 1e-4


class TilePair(NamedTuple):
    """Pairwise matrices for two tiles, with both axes sorted by member name. Undefined correlations are NaN."""

    correlations: np.ndarray
    share_enough_days: np.ndarray
    is_one_tile: bool


# Returns a boolean mask of the pairs to keep.
PairSelector = Callable[[TilePair], np.ndarray]


def correlate_within_groups(
    series: DataFrame,
    group_col: str,
    member_col: str,
    min_days: int,
    selector: PairSelector,
    tile_size: int = TILE_MEMBERS,
) -> DataFrame:
    """Return one row per selected pair in each group, with the group, `one` < `other`, day_count and correlation.

    `series` has one row per group and member, with the arrays `days` and `values`; it is read twice. A pair needs
    `min_days` overlapping days. Its correlation is null if either series is constant over them.
    """
    series = series.where(col(group_col).isNotNull() & (size("days") >= min_days))
    tile_counts = series.groupBy(group_col).agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    replicated = (
        series.join(materialize(tile_counts, "tile-counts"), group_col)
        .withColumn("tile", pmod(xxhash64(member_col), "tiles"))
        .withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
        .select(
            group_col,
            col(member_col).alias("member"),
            "days",
            "values",
            "tile",
            least("tile", "partner").alias("low"),
            greatest("tile", "partner").alias("high"),
        )
    )

    def correlate_tiles(table: pa.Table) -> pa.Table:
        table = table.sort_by("member")
        left, right = (
            table.filter(pc.equal(table["tile"], table[side]))
            for side in ("low", "high")
        )
        calendar = np.unique(pc.list_flatten(table["days"]).to_numpy())
        overlap, correlations = pairwise_pearson(
            *(align_to_calendar(side, calendar, np.nan) for side in (left, right))
        )
        eligible = overlap >= min_days
        is_same_tile = table["low"][0] == table["high"][0]
        if is_same_tile:
            np.fill_diagonal(eligible, False)
        selected = selector(
            TilePair(np.where(eligible, correlations, np.nan), eligible, is_same_tile)
        )
        i, j = np.nonzero(
            np.triu(selected | selected.T, 1) if is_same_tile else selected
        )
        left_members = left["member"].take(i)
        right_members = right["member"].take(j)
        return pa.table(
            {
                group_col: left[group_col].take(i),
                "one": pc.min_element_wise(left_members, right_members),
                "other": pc.max_element_wise(left_members, right_members),
                "day_count": overlap[i, j].astype(np.int64),
                "correlation": pa.array(correlations[i, j], from_pandas=True),
            }
        )

    group_type = series.schema[group_col].dataType.simpleString()
    schema = f"{group_col} {group_type}, one string, other string, day_count bigint, correlation double"
    return replicated.groupBy(group_col, "low", "high").applyInArrow(
        correlate_tiles, schema
    )


def pairwise_pearson(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap count and the correlation over shared non-NaN columns for each `left`/`right` row pair."""
    (x, has_x), (y, has_y) = _centre_on_median(left), _centre_on_median(right)
    overlap = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(all="ignore"):
        centred_sq_x = sum_sq_x - sum_x**2 / overlap
        centred_sq_y = sum_sq_y - sum_y**2 / overlap
        correlations = (x @ y.T - sum_x * sum_y / overlap) / np.sqrt(
            centred_sq_x * centred_sq_y
        )
    ill_conditioned = (centred_sq_x < _WELL_CONDITIONED * sum_sq_x) | (
        centred_sq_y < _WELL_CONDITIONED * sum_sq_y
    )
    ill_conditioned &= overlap > 1
    for i in np.flatnonzero(ill_conditioned.any(axis=1)):
        correlations[i, ill_conditioned[i]] = _pearson(
            left[i], right[ill_conditioned[i]]
        )
    return overlap, np.where(overlap > 1, np.clip(correlations, -1, 1), np.nan)


def every_pair(tiles: TilePair) -> np.ndarray:
    """Select all pairs with enough overlap. Intended for inherently small groups that need the full matrix."""
    return tiles.share_enough_days


def top_k_selector(k: int, decimals: int) -> PairSelector:
    """Build a selector for each member's top `k` correlations, rounding to `decimals` and breaking ties by name."""

    def select_top_k_per_row(scores: np.ndarray) -> np.ndarray:
        selected = np.zeros(scores.shape, bool)
        remaining = np.where(np.isnan(scores), -np.inf, scores)
        for _ in range(min(k, scores.shape[1])):
            max_indices = np.arange(len(remaining)), remaining.argmax(axis=1)
            selected[max_indices], remaining[max_indices] = True, -np.inf
        return selected

    def select_pairs(tiles: TilePair) -> np.ndarray:
        scores = np.round(tiles.correlations, decimals)
        return (
            select_top_k_per_row(scores) | select_top_k_per_row(scores.T).T
        ) & ~np.isnan(scores)

    return select_pairs


def connectivity_selector(threshold: float) -> PairSelector:
    """Build a selector that preserves the connected components formed by correlations of at least `threshold`.

    Each member is paired with the first member of the other tile that it reaches, directly or transitively. This
    yields one pair per member regardless of graph density and avoids long paths.
    """

    def select_pairs(tiles: TilePair) -> np.ndarray:
        adjacency = tiles.correlations >= threshold
        if tiles.is_one_tile:
            np.fill_diagonal(adjacency, True)
        selected = np.zeros(adjacency.shape, bool)
        for first_row in np.flatnonzero(adjacency.any(axis=1)):
            if not selected[first_row].any():
                rows, columns = _find_reachable(first_row, adjacency)
                selected[first_row, columns] = selected[rows, columns.argmax()] = True
        return selected

    return select_pairs


def _find_reachable(
    start_row: int, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the rows and columns reachable from `start_row`, using breadth-first search."""
    rows = np.zeros(adjacency.shape[0], bool)
    columns = np.zeros(adjacency.shape[1], bool)
    frontier_rows = np.arange(len(rows)) == start_row
    while frontier_rows.any():
        frontier_columns = adjacency[frontier_rows].any(axis=0) & ~columns
        rows = rows | frontier_rows
        columns = columns | frontier_columns
        frontier_rows = adjacency[:, frontier_columns].any(axis=1) & ~rows
    return rows, columns


def _centre_on_median(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return median-centred rows with NaN set to 0, and a non-NaN mask. The median makes constant rows exactly zero."""
    present = ~np.isnan(matrix)
    medians = np.nanmedian(matrix, axis=1, keepdims=True) if len(matrix) else 0.0
    return np.where(present, matrix - medians, 0.0), present.astype(float)


def _pearson(series: np.ndarray, other_series: np.ndarray) -> np.ndarray:
    """Correlate `series` with each row of `other_series`, centring each pair on its overlapping columns only."""
    overlap_mask = ~np.isnan(series) & ~np.isnan(other_series)
    x, y = (np.where(overlap_mask, side, np.nan) for side in (series, other_series))
    x, y = (side - np.nanmin(side, axis=1, keepdims=True) for side in (x, y))
    x, y = (side - np.nanmean(side, axis=1, keepdims=True) for side in (x, y))
    with np.errstate(all="ignore"):
        return (
            np.nansum(x * y, axis=1)
            / np.sqrt(np.nansum(x * x, axis=1))
            / np.sqrt(np.nansum(y * y, axis=1))
        )


register_pickle_by_value(__name__)
