"""Find hash keys shared by multiple owners at scale, and split large groups into tiles for pairwise comparison."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wickline.llm.support.arrays import (
    mix64,
    concat_ranges,
    runs,
    slice_by_weight,
    is_run_start,
)
from wickline.llm.support.tasks import map_batches, map_groups
from wickline.llm.support.text import pack_leading_bytes

POSTINGS_PER_BUCKET = 500_000


def find_shared_postings(
    owners_df: DataFrame, key_bytes: int, posting_count: int
) -> DataFrame:
    """Return (key, owner) rows for every key with at least two distinct owners. The result may contain duplicates.

    `owners_df` is a materialized table of a bigint `owner` and its distinct `keys`: hashes of `key_bytes` bytes each,
    packed into one binary value. An owner may be repeated with the same keys. `posting_count` is the approximate total
    number of keys across all owners.

    Most keys have a single owner, so they are shuffled as binary packets into fixed-size buckets instead of being
    exploded into rows. To limit skew, a batch sends at most three postings to a key's hash bucket. A key with more is
    already known to be shared, so its overflow postings are salted and routed together.
    """
    buckets = max(1, ceil(posting_count / POSTINGS_PER_BUCKET))
    pack = partial(_pack_postings, key_bytes, buckets)
    packets = map_batches(
        owners_df.select("owner", "keys"),
        pack,
        "bucket bigint, keys binary, owners binary",
    )
    return map_groups(
        packets,
        ["bucket"],
        partial(_filter_shared_keys, key_bytes),
        "key bigint, owner bigint",
    )


def replicate_to_tiles(df: DataFrame, id_column: str, block_count: Column) -> DataFrame:
    """Hash each group's rows into `block_count` blocks and replicate them to one `tile` per pair of blocks.

    Every pair of rows then shares a tile of at most two blocks. `side` is 0 when a block is paired with itself. In the
    other tiles it is 1 or 2, and only pairs from opposite sides need comparing, as the rest are covered elsewhere.
    """
    block = pmod(xxhash64(id_column), block_count)
    other_block = col("other_block")
    tile = least(block, other_block) * block_count + greatest(block, other_block)
    side = when(block == other_block, 0).when(block < other_block, 1).otherwise(2)
    replicated_df = df.withColumn(
        "other_block", explode(sequence(lit(0), block_count - 1))
    )
    return replicated_df.withColumns({"tile": tile, "side": side}).drop("other_block")


def _pack_postings(
    key_bytes: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_weight(
            pc.binary_length(batch["keys"]).to_numpy(), POSTINGS_PER_BUCKET * key_bytes
        ):
            rows = batch[chunk].take(
                np.unique(batch[chunk]["owner"].to_numpy(), return_index=True)[1]
            )
            keys = _unpack_integers(rows["keys"], key_bytes)
            owners = np.repeat(
                rows["owner"].to_numpy(),
                pc.binary_length(rows["keys"]).to_numpy() // key_bytes,
            )
            key_order = np.argsort(keys)
            keys, owners = keys[key_order], owners[key_order]
            bucket_ids = mix64(keys)
            starts, lengths = runs(keys)
            starts, overflow_counts = starts[lengths > 3], lengths[lengths > 3] - 2
            bucket_ids[concat_ranges(starts + 2, overflow_counts)] += mix64(
                rows["owner"].to_numpy()
            ).sum()
            bucket_ids = (bucket_ids % np.uint64(buckets)).astype(np.int64)
            bucket_order = np.argsort(bucket_ids)
            starts, _ = runs(bucket_ids[bucket_order])
            packed_keys = (
                keys[bucket_order].view(np.uint8).reshape(-1, 8)[:, :key_bytes]
            )
            if len(starts):
                yield pa.record_batch(
                    {
                        "bucket": bucket_ids[bucket_order[starts]],
                        "keys": [
                            packet.tobytes()
                            for packet in np.split(packed_keys, starts[1:])
                        ],
                        "owners": [
                            packet.tobytes()
                            for packet in np.split(owners[bucket_order], starts[1:])
                        ],
                    }
                )


def _filter_shared_keys(key_bytes: int, packets: pa.Table) -> dict:
    keys = _unpack_integers(packets["keys"], key_bytes).view(np.int64)
    owners = _unpack_integers(packets["owners"], 8).view(np.int64)
    order = np.argsort(keys)
    order = order[_is_in_duplicate_run(keys[order])]
    order = order[np.lexsort((owners[order], keys[order]))]
    order = order[is_run_start(keys[order]) | is_run_start(owners[order])]
    order = order[_is_in_duplicate_run(keys[order])]
    return {"key": keys[order], "owner": owners[order]}


def _is_in_duplicate_run(values: np.ndarray) -> np.ndarray:
    lengths = runs(values)[1]
    return np.repeat(lengths > 1, lengths)


def _unpack_integers(packed: pa.Array | pa.ChunkedArray, byte_width: int) -> np.ndarray:
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    return pack_leading_bytes(data, slice(0, len(data), byte_width), byte_width)
