"""Approximate nearest neighbour search over equal-norm vectors, using an inverted-file (IVF) index.

About sqrt(n) vectors are sampled as pivots. Each vector is assigned to the cell of its nearest pivot, and a query
probes only its nearest cells. Cells with many vectors or queries are split into a grid of bounded-size shards.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wickline.operators.matrices import to_matrix, register_pickle_by_value
from wickline.operators.ordering import top_per_group
from wickline.storage.scratch import materialize

PROBED_CELLS = 32
SHARD_VECTORS = 50_000
MAX_PIVOTS = 65_536
_MAX_SIMILARITIES_PER_BATCH = 4_000_000


def find_cross_owner_neighbours(
    vectors: DataFrame,
    k: int,
    probes: int = PROBED_CELLS,
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """For each owner's query vector, find `k` approximate nearest neighbours from other owners, or all if fewer exist.

    `vectors` has the columns owner, item, vector and is_query, and is read several times. The result has owner,
    match_owner, match_item, the exact Euclidean distance, and place (the rank).
    """
    item_type = vectors.schema["item"].dataType.simpleString()

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(
            shard.filter(shard["is_query"]),
            shard.filter(pc.invert(shard["is_query"])),
            k,
        )

    shards = _replicate_to_shards(
        materialize(_assign_cells(vectors, k, probes), "cells"), shard_vectors
    )
    matches = shards.groupBy("cell", "query_shard", "vector_shard").applyInArrow(
        search,
        f"owner string, match_owner string, match_item {item_type}, distance double",
    )
    return top_per_group(
        matches, ["owner"], ["distance", "match_owner", "match_item"], k
    )


def _assign_cells(vectors: DataFrame, k: int, probes: int) -> DataFrame:
    """Assign each vector to its nearest cell, and replicate each query, with is_query set, to every cell it probes."""
    vectors = vectors.select("owner", "item", "vector", "is_query")
    num_vectors = max(vectors.count(), 1)
    num_pivots = min(math.isqrt(num_vectors), MAX_PIVOTS)
    sample_key = pmod(xxhash64("owner", "item"), lit(num_vectors))
    sample = (
        vectors.filter(sample_key < 2 * num_pivots + 50)
        .orderBy(sample_key, "owner", "item")
        .limit(num_pivots)
        .toArrow()
    )
    pivot_table = vectors.sparkSession.sparkContext.broadcast(sample)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivots, indices = np.unique(
                to_matrix(pivot_table.value["vector"]).round(6),
                axis=0,
                return_index=True,
            )
            pivot_owners = pivot_table.value["owner"].to_numpy()[indices]
            for chunk in _split_rows(batch, len(pivots)):
                similarity = to_matrix(chunk["vector"]) @ pivots.T
                yield _build_cell_batch(
                    chunk, np.arange(chunk.num_rows), similarity.argmax(axis=1), False
                )
                query_rows = np.flatnonzero(
                    chunk["is_query"].to_numpy(zero_copy_only=False)
                )
                owners = chunk["owner"].take(query_rows).to_numpy(zero_copy_only=False)
                queries, cells = np.nonzero(
                    _select_probe_cells(
                        similarity[query_rows], owners, pivot_owners, k, probes
                    )
                )
                yield _build_cell_batch(chunk, query_rows[queries], cells, True)

    return vectors.mapInArrow(
        assign, vectors.withColumn("cell", lit(0).cast("bigint")).schema.toNullable()
    )


def _select_probe_cells(
    similarity: np.ndarray,
    owners: np.ndarray,
    pivot_owners: np.ndarray,
    k: int,
    probes: int,
) -> np.ndarray:
    """Select each query's nearest cells, or all cells if fewer than `k` of their pivots belong to other owners."""
    probes = min(probes, len(pivot_owners))
    nearest = np.argpartition(-similarity, probes - 1, axis=1)[:, :probes]
    probe_mask = np.zeros(similarity.shape, bool)
    np.put_along_axis(probe_mask, nearest, True, axis=1)
    probe_mask[(pivot_owners[nearest] != owners[:, None]).sum(axis=1) < k] = True
    return probe_mask


def _build_cell_batch(
    chunk: pa.RecordBatch, rows: np.ndarray, cells: np.ndarray, is_query: bool
) -> pa.RecordBatch:
    columns = {name: chunk[name].take(rows) for name in ("owner", "item", "vector")}
    return pa.record_batch(
        {**columns, "is_query": np.full(len(rows), is_query), "cell": cells}
    )


def _replicate_to_shards(assignments: DataFrame, shard_vectors: int) -> DataFrame:
    """Replicate rows so that every query shard is paired with every vector shard in the same cell."""
    is_query = col("is_query")
    # Safe to broadcast: one row per pivot, so at most MAX_PIVOTS rows.
    shard_counts = assignments.groupBy("cell").agg(
        ceil(count_if(is_query) / shard_vectors).alias("query_shards"),
        ceil(count_if(~is_query) / shard_vectors).alias("vector_shards"),
    )
    active_cells = broadcast(
        shard_counts.filter((col("query_shards") > 0) & (col("vector_shards") > 0))
    )

    def select_by_side(query_col: str, vector_col: str) -> Column:
        return when(is_query, col(query_col)).otherwise(col(vector_col))

    return (
        assignments.join(active_cells, "cell")
        .withColumn(
            "own",
            pmod(
                xxhash64("owner", "item"),
                select_by_side("query_shards", "vector_shards"),
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(lit(0), select_by_side("vector_shards", "query_shards") - 1)
            ),
        )
        .withColumns(
            {
                "query_shard": select_by_side("own", "other"),
                "vector_shard": select_by_side("other", "own"),
            }
        )
        .select(*assignments.columns, "query_shard", "vector_shard")
    )


def _search_shard(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    candidates = to_matrix(corpus["vector"])
    owners = pc.unique(corpus["owner"])
    candidate_owners = pc.index_in(corpus["owner"], owners).to_numpy()
    k = min(k, len(candidates))
    results = []
    for chunk in _split_rows(queries, len(candidates)):
        query_matrix = to_matrix(chunk["vector"])
        is_other_owner = (
            pc.index_in(chunk["owner"], owners).fill_null(-1).to_numpy()[:, None]
            != candidate_owners
        )
        top_k = np.argpartition(
            np.where(is_other_owner, -(query_matrix @ candidates.T), np.inf),
            k - 1,
            axis=1,
        )[:, :k]
        i, rank = np.nonzero(np.take_along_axis(is_other_owner, top_k, axis=1))
        j = top_k[i, rank]
        matches = {
            "owner": chunk["owner"].take(i),
            "match_owner": corpus["owner"].take(j),
            "match_item": corpus["item"].take(j),
            "distance": np.linalg.norm(query_matrix[i] - candidates[j], axis=1),
        }
        results.append(pa.table(matches))
    return pa.concat_tables(results)


def _split_rows(
    rows: pa.Table | pa.RecordBatch, num_candidates: int
) -> Iterator[pa.Table | pa.RecordBatch]:
    chunk_size = max(1, _MAX_SIMILARITIES_PER_BATCH // num_candidates)
    for offset in range(0, rows.num_rows, chunk_size):
        yield rows.slice(offset, chunk_size)


register_pickle_by_value(__name__)
