"""Distributed similarity join: partition by pivot, replicate boundary documents, and join the regions recursively.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Random pivots partition text poorly, because all unrelated documents are at distance 1 from them. The initial pivots
   are therefore derived from shingles: a shingle's pivot is the lowest-id document that contains it, and a document is
   assigned to the pivot regions of its rarest shingles. Prefix filtering guarantees that two similar documents share
   one of those. A document with too many unique shingles is not near any pivot, and its set is never shuffled.
3. A region too large for one task is recursively split into the Voronoi cells of sampled pivots. Documents within
   another cell's triangle-inequality window are replicated to that cell. A region that stops shrinking is tiled.
4. Tasks continue the recursion locally and compare the remaining candidates exactly. They return link counts and a
   spanning forest instead of pairs, and the forests are merged using connected components.

Each copy of a document has `marks` for its earlier regions, the levels at which it is a replica, and its tile side.
A pair is counted exactly once, in the only place where the two documents have no mark in common.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial, reduce
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from wickline.llm.jaccard.geometry import (
    PIVOTS_PER_SPLIT,
    REQUIRED_SHRINK_RATIO,
    SetCollection,
    similar_pairs,
    voronoi_cells,
)
from wickline.llm.jaccard.shingles import shingle_sets
from wickline.llm.support.arrays import flatten_list_array, merge_components
from wickline.llm.support.bloom import BloomFilter, bloom_anti_join
from wickline.llm.support.postings import replicate_to_tiles, find_shared_postings
from wickline.llm.support.tasks import map_groups, map_texts
from wickline.operators.components import component_roots
from wickline.operators.skew import salted_lookup, with_group_aggregates
from wickline.storage.scratch import materialize, materialize_result

# Maximum load per task, in shingles. Each document adds a fixed overhead, which also bounds the number of comparisons.
MAX_REGION_LOAD = 1_000_000
_LOAD_PER_DOCUMENT = 400


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_region_load: int = MAX_REGION_LOAD,
) -> DataFrame:
    """Cluster near-duplicate documents, returning doc_id, n_shingles, component_id and n_links for every id.

    Two documents are linked if the Jaccard similarity of their shingle sets is greater than or equal to `threshold`.
    `component_id` is the smallest id in the connected component, and `n_links` is the number of other documents linked
    directly. Shingles are compared by 64-bit hash, and texts are never truncated.

    Texts that are null or contain no words have no links. Rows with a null id are dropped. Rows that share an id are
    treated as one document, using the text with the most shingles. Empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"), col(text_column).alias("text")
    )
    texts = texts.filter(col("doc_id").isNotNull())
    run_join = partial(
        _run_similarity_join,
        texts,
        shingle_words,
        Fraction(threshold).limit_denominator(10**6),
        max_region_load,
    )
    return materialize_result(docs.sparkSession, "jaccard-join", run_join)


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop near-duplicates, keeping all columns of the rows whose id is null or the smallest in its component."""
    components = jaccard_join(docs, shingle_words, threshold, id_column, text_column)
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return bloom_anti_join(docs, [col(id_column).cast("long")], duplicate_ids)


def _run_similarity_join(
    texts: DataFrame, width: int, threshold: Fraction, max_load: int
) -> DataFrame:
    compute_sets = partial(_compute_sets_and_probes, width, threshold)
    documents = materialize_result(
        texts.sparkSession,
        "shingle-sets",
        partial(_apply_prefix_filter, texts, compute_sets),
    )
    representatives = documents.filter(col("n_shingles") > 0).groupBy(
        "digest", "has_neighbours"
    )
    representatives = representatives.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    representatives = materialize(
        representatives.filter(col("has_neighbours") | (col("copies") > 1)), "points"
    )

    candidates = representatives.filter("has_neighbours").select(
        "doc_id", "digest", "copies"
    )
    candidate_texts, _ = BloomFilter.of(candidates).split(texts, col("doc_id"))
    schema = "digest binary, n_shingles bigint, shared_needed bigint, probe_count int, shingles array<bigint>"
    sets = map_texts(
        candidate_texts, "text", [col("doc_id")], compute_sets, schema
    ).dropDuplicates(["doc_id", "digest"])
    sets = materialize(sets.join(candidates, ["doc_id", "digest"]), "crowded-sets")
    regions = materialize(_assign_initial_regions(sets), "first-regions")
    forests = materialize(_join_regions(regions, sets, threshold, max_load), "forests")

    roots = component_roots(forests.select("doc_id", "root")).withColumnRenamed(
        "node", "doc_id"
    )
    link_counts = forests.groupBy("doc_id").agg(F.sum("links").alias("links"))
    components_by_digest = representatives.join(roots, "doc_id", "left").join(
        link_counts, "doc_id", "left"
    )
    components_by_digest = components_by_digest.select(
        "digest",
        coalesce("root", "doc_id").alias("root"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("links"),
    )
    return salted_lookup(
        documents, components_by_digest, "digest", spread_by="doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        coalesce("links", lit(0)).alias("n_links"),
    )


def _compute_sets_and_probes(width: int, threshold: Fraction, texts: list[str]) -> dict:
    """Compute each text's shingle set and probes: possible prefix shingles, one of which any similar set must contain.

    Shingles follow one global order: first those in a fixed fraction of the hash range, rarest first, then the rest by
    hash. Only that fraction needs frequency counts, and prefix filtering stays exact because all sets share the order.
    """
    sets = shingle_sets(texts, width)
    hash_cutoff = np.uint64(
        int(min(1, 2 * (1 - threshold) + Fraction(1, 10)) * (2**64 - 1))
    )
    prefix_lengths = [
        len(shingles) - ceil(threshold * len(shingles)) + 1 for shingles in sets
    ]
    probe_sets = [
        shingles[: max(prefix_length, shingles.searchsorted(hash_cutoff, "right"))]
        for shingles, prefix_length in zip(sets, prefix_lengths)
    ]
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [xxh3_128_digest(shingles) for shingles in sets],
        "shingles": [shingles.view(np.int64) for shingles in sets],
        "keys": [probes.tobytes() for probes in probe_sets],
        "probe_count": [len(probes) for probes in probe_sets],
        "shared_needed": [
            len(probes) - prefix_length + 1
            for probes, prefix_length in zip(probe_sets, prefix_lengths)
        ],
    }


def _apply_prefix_filter(texts: DataFrame, describe: Callable) -> DataFrame:
    """Return each id's n_shingles and digest, and whether its prefix shares a shingle with another set."""
    schema = "n_shingles bigint, digest binary, shared_needed bigint, probe_count int, keys binary"
    probes = materialize(
        map_texts(texts, "text", [col("doc_id")], describe, schema), "shingle-probes"
    )
    probe_count = probes.agg(F.sum("probe_count")).first()[0] or 0
    shared_postings = find_shared_postings(
        probes.withColumn("owner", xxhash64("digest")), 8, probe_count
    )
    largest_sets = probes.groupBy("doc_id").agg(
        F.max(struct("n_shingles", "digest", "shared_needed")).alias("set")
    )
    documents = largest_sets.select(
        "doc_id", "set.*", xxhash64("set.digest").alias("owner")
    )
    shared_counts = salted_lookup(
        documents, shared_postings.groupBy("owner").count(), "owner", spread_by="doc_id"
    )
    has_neighbours = coalesce("count", lit(0)) >= col("shared_needed")
    return shared_counts.select(
        "doc_id", "n_shingles", "digest", has_neighbours.alias("has_neighbours")
    )


def _assign_initial_regions(sets: DataFrame) -> DataFrame:
    """Assign each set to the pivot regions of its prefix shingles."""
    probes = sets.select(
        "doc_id", explode(F.slice("shingles", 1, col("probe_count"))).alias("shingle")
    )
    probe_pivots = with_group_aggregates(
        probes, "shingle", "doc_id", holders=F.count("*"), pivot=F.min("doc_id")
    )
    rarest_first = sort_array(
        collect_list(struct("holders", "shingle", xxhash64("pivot").alias("region")))
    )
    candidate_regions = (
        probe_pivots.filter(col("holders") > 1)
        .groupBy("doc_id")
        .agg(rarest_first["region"].alias("regions"))
    )
    shared_prefix_length = greatest(
        size("regions") - col("shared_needed") + 1, lit(0)
    ).cast("int")
    assignments = sets.select("doc_id", "n_shingles", "shared_needed").join(
        candidate_regions, "doc_id"
    )
    assignments = assignments.withColumn(
        "regions",
        array_sort(array_distinct(F.slice("regions", 1, shared_prefix_length))),
    )
    assignments = assignments.select(
        "*", posexplode("regions").alias("earlier", "region")
    )
    marks = F.slice("regions", 1, col("earlier")).alias("marks")
    return assignments.select(
        "region", "doc_id", "n_shingles", marks, lit(2**63 - 1).alias("parent_load")
    )


def _join_regions(
    regions: DataFrame, sets: DataFrame, threshold: Fraction, max_load: int
) -> DataFrame:
    """Return (doc_id, root, links) for each copy of a set with links in its region. Shingles are joined in last."""
    load = col("load")
    leaf_regions = []
    payloads = sets.select("doc_id", "copies", "shingles")
    should_split = (
        (load > max_load)
        & (col("members") > 2)
        & (load <= REQUIRED_SHRINK_RATIO * col("parent_load"))
    )
    for level in count():
        aggregates = {
            "load": F.sum(col("n_shingles") + _LOAD_PER_DOCUMENT),
            "members": F.count("*"),
        }
        sized_regions = materialize(
            with_group_aggregates(regions, "region", "doc_id", **aggregates).filter(
                "members > 1"
            ),
            "regions",
        )
        leaf_regions.append(sized_regions.filter(~should_split))
        if sized_regions.filter(should_split).isEmpty():
            break
        cells = _split_regions(
            sized_regions.filter(should_split), payloads, threshold, max_load, level
        )
        regions = materialize(cells, "cells")
    block_count = when(
        load > max_load, least(F.ceil(2 * load / max_load), "members")
    ).otherwise(1)
    tiles = replicate_to_tiles(
        reduce(DataFrame.unionByName, leaf_regions).join(payloads, "doc_id"),
        "doc_id",
        block_count,
    )
    tiles = tiles.withColumn(
        "marks", _append_mark_if(col("side") > 0, "side", col("side"))
    )
    schema = "doc_id bigint, root bigint, links bigint"
    return map_groups(tiles, ["region", "tile"], partial(_join_tile, threshold), schema)


def _split_regions(
    regions: DataFrame, sets: DataFrame, threshold: Fraction, max_load: int, level: int
) -> DataFrame:
    """Split each region into Voronoi cells, processing it in task-sized slices that share the same candidate pivots."""
    slice_count = F.ceil(col("load") / max_load)
    sample_key = pmod(xxhash64("region", "doc_id"), col("members"))
    sample_rank = row_number().over(
        Window.partitionBy("region").orderBy(sample_key, "doc_id")
    )
    # Only a few dozen members per region pass this filter, so no task has to sort a whole region.
    sampled = regions.filter(sample_key < 4 * PIVOTS_PER_SPLIT).withColumn(
        "draw", sample_rank
    )
    pivots = sampled.filter(col("draw") <= PIVOTS_PER_SPLIT).join(sets, "doc_id")
    pivots = pivots.withColumn("slice", explode(sequence(lit(0), slice_count - 1)))
    slice_id = pmod(xxhash64("doc_id"), slice_count)
    members = regions.join(sets, "doc_id").withColumns(
        {"draw": lit(0), "slice": slice_id}
    )
    passthrough_schema = "region bigint, doc_id bigint, n_shingles bigint, marks array<bigint>, load bigint"
    schema = f"{passthrough_schema}, cell bigint, visits boolean"
    cells = map_groups(
        members.unionByName(pivots),
        ["region", "slice"],
        partial(_assign_cells, threshold),
        schema,
    )
    return cells.select(
        xxhash64("region", "cell").alias("region"),
        "doc_id",
        "n_shingles",
        _append_mark_if(col("visits"), "visitor", lit(level)).alias("marks"),
        col("load").alias("parent_load"),
    )


def _append_mark_if(condition: Column, kind: str, number: Column) -> Column:
    return when(
        condition, array_append("marks", xxhash64(lit(kind), number))
    ).otherwise(col("marks"))


def _assign_cells(threshold: Fraction, rows: pa.Table) -> dict:
    rows = rows.sort_by("draw")
    is_pivot = rows["draw"].to_numpy() > 0
    members = np.flatnonzero(~is_pivot)
    primary_cells, membership = voronoi_cells(
        SetCollection(*flatten_list_array(rows["shingles"])),
        members,
        np.flatnonzero(is_pivot),
        threshold,
    )
    member_indices, cells = np.nonzero(membership)
    assigned_rows = rows.take(members[member_indices])
    return dict(
        zip(assigned_rows.column_names, assigned_rows.columns),
        cell=cells,
        visits=cells != primary_cells[member_indices],
    )


def _join_tile(threshold: Fraction, rows: pa.Table) -> dict:
    rows = rows.sort_by("doc_id")
    doc_ids = rows["doc_id"].to_numpy()
    copy_counts = rows["copies"].to_numpy()
    marks = SetCollection(*flatten_list_array(rows["marks"]))
    roots = np.arange(len(doc_ids))
    link_counts = np.zeros(len(doc_ids), np.int64)
    for left_indices, right_indices, is_similar in similar_pairs(
        SetCollection(*flatten_list_array(rows["shingles"])), threshold
    ):
        left_matches, right_matches = np.nonzero(is_similar)
        roots = merge_components(
            roots, left_indices[left_matches], right_indices[right_matches]
        )
        should_count = is_similar & (marks.overlaps(left_indices, right_indices) == 0)
        link_counts[left_indices] += should_count @ copy_counts[right_indices]
        link_counts[right_indices] += copy_counts[left_indices] @ should_count
    is_linked = (link_counts > 0) | (roots != np.arange(len(doc_ids)))
    return {
        "doc_id": doc_ids[is_linked],
        "root": doc_ids[roots[is_linked]],
        "links": link_counts[is_linked],
    }
