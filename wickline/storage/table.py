"""Parquet tables with atomic, idempotent appends and upserts, for clusters without a transactional table format.

Each commit writes a directory under `data/`, then an empty marker with the same name under `commits/`. Readers only
scan directories that have a marker, so they never see a partial commit. Upserts are merge-on-read: they write only the
changed rows, regardless of table size, and readers resolve the latest record per key. Only changed keys from the base
(oldest) layer take part in that merge. Consecutive small commits are compacted into larger delta layers, and into the
base layer once they are large relative to it. Concurrent writers are not supported.
"""

import time
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from wickline.operators.latest import latest_per_key
from wickline.operators.pruning import filter_by_keys
from wickline.sources.tables import create_empty_df
from wickline.storage.files import Files, OwnFolder

FOLD_FAN_IN = 16
MAX_COMPACTION_SPAN = FOLD_FAN_IN**3
READER_GRACE_SECONDS = 3600

# Rewriting a table when its deltas reach this fraction of the base layer's size keeps write amplification constant.
COMPACT_FROM_SHARE = 0.25


@dataclass(frozen=True)
class TableSpec:
    """The schema, primary key and sort order of a table.

    Without `keys` the table is append-only. With `keys` it keeps one row per key: the greatest by `order` (nulls
    lowest), with ties broken by the latest commit. Files are sorted by `sort_by` so filters on it can skip most pages.
    """

    schema: str
    keys: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def at(self, spark: SparkSession, path: str) -> "StoredTable":
        """Return a handle to the table with this spec at `path`. The table does not have to exist yet."""
        return StoredTable(spark, path, self)


class _Layer(NamedTuple):
    """A data directory containing commits `first` through `last`, inclusive."""

    first: int
    last: int
    name: str

    @classmethod
    def named(cls, name: str) -> "_Layer":
        first, last, _attempt_id = name.split("-")
        return cls(int(first), int(last), name)

    @property
    def span(self) -> int:
        return self.last - self.first + 1


class StoredTable:
    """A Parquet table with atomic commits. Commit 0 is the initial load, if any."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self._spark = spark
        self._path = path
        self._spec = spec
        self.keys = spec.keys
        self._fields = StructType.fromDDL(spec.schema)
        self._files = Files(spark)
        self._layers_as_written: list[_Layer] = []
        self._own: dict[_Layer, list[OwnFolder]] = {}
        self._folded: list[tuple[float, OwnFolder]] = []

    def read(self) -> DataFrame:
        """Read the table as of the latest commit. Return an empty DataFrame if there are no commits."""
        return self.snapshot()[1]

    def snapshot(self) -> tuple[int, DataFrame]:
        """Return the latest commit number and the table's rows as of that commit."""
        layers = self._layers()
        return _last_commit(layers), self._merged(layers).filter(
            ~col("_removed")
        ).select(*self._fields.names)

    def last_commit(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return _last_commit(self._layers())

    def has_commit(self, number: int) -> bool:
        """Return whether the table has a commit numbered `number` or higher."""
        return any(layer.last >= number for layer in self._layers())

    def commit(
        self, rows: DataFrame, number: int | None = None, removed: Column | bool = False
    ) -> bool:
        """Append or upsert `rows`, which must be unique by key. Rows matching `removed` are tombstones for their key.

        The write is skipped if the table has already reached commit `number`, which makes micro-batch retries
        idempotent. Return whether the rows were written.
        """
        if number is None:
            number = self.last_commit() + 1
        elif self.has_commit(number):
            return False
        metadata_columns = lit(number).cast("bigint").alias("_commit"), lit(
            removed
        ).alias("_removed")
        data_columns = [col(field.name).cast(field.dataType) for field in self._fields]
        self._write(rows.select(*data_columns, *metadata_columns), number, number)
        self._fold_small_layers()
        return True

    def compact(self) -> None:
        """Compact the table into a single layer so that reads need no shuffle."""
        layers = self._layers()
        if len(layers) > 1:
            self._fold(layers)

    def compact_if_due(self) -> bool:
        """Compact a keyed table if its deltas are large relative to the base layer. Return whether compaction ran."""
        layers = self._layers()
        if not self.keys or len(layers) < 2:
            return False
        base_size, *delta_sizes = (
            self._files.size(self._data_path(layer)) for layer in layers
        )
        if should_compact := sum(delta_sizes) >= COMPACT_FROM_SHARE * base_size:
            self.compact()
        return should_compact

    def _layers(self) -> list[_Layer]:
        """Return the active layers, oldest first. The writer caches them to avoid listing the commit markers again."""
        if self._layers_as_written:
            return self._layers_as_written
        return _active_layers(
            [_Layer.named(name) for name in self._files.names(f"{self._path}/commits")]
        )

    def _merged(self, layers: list[_Layer]) -> DataFrame:
        """Merge layers by key. Delta sizes are known, so Spark broadcasts small key sets to avoid a base shuffle."""
        if not self.keys or len(layers) < 2:
            return self._scan(layers)
        base_df = self._scan(layers[:1])
        delta_df = self._scan(layers[1:])
        unchanged_df = filter_by_keys(base_df, delta_df, self.keys, "left_anti")
        if self._spec.order:
            delta_df = delta_df.union(
                filter_by_keys(base_df, delta_df, self.keys, "left_semi")
            )
        return unchanged_df.union(
            latest_per_key(delta_df, self.keys, (*self._spec.order, "_commit"))
        )

    def _scan(self, layers: list[_Layer]) -> DataFrame:
        schema = f"{self._spec.schema}, _commit bigint, _removed boolean"
        if not layers:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*map(self._data_path, layers))

    def _data_path(self, layer: _Layer) -> str:
        return f"{self._path}/data/{layer.name}"

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        layer = _Layer.named(f"{first:012d}-{last:012d}-{uuid.uuid4().hex}")
        folder = OwnFolder(self._files, self._data_path(layer))
        if self._spec.sort_by:
            rows = rows.sortWithinPartitions(*self._spec.sort_by)
        rows.write.mode("append").parquet(folder.path)
        marker = OwnFolder(self._files, f"{self._path}/commits/{layer.name}")
        self._own[layer] = [marker, folder]
        self._layers_as_written = _active_layers([*self._layers(), layer])

    def _fold_small_layers(self) -> None:
        while True:
            candidates = [layer for layer in self._layers() if layer.first > 0][
                -FOLD_FAN_IN:
            ]
            if (
                len(candidates) < FOLD_FAN_IN
                or candidates[0].span > candidates[-1].span
                or candidates[0].span >= MAX_COMPACTION_SPAN
            ):
                return
            if not self.compact_if_due():
                self._fold(candidates)

    def _fold(self, layers: list[_Layer]) -> None:
        """Compact layers into one. Superseded layers this writer created are deleted after the reader grace period."""
        self._write(
            _repartition_by_range(self._merged(layers), self._spec.sort_by),
            layers[0].first,
            layers[-1].last,
        )
        now = time.monotonic()
        self._folded += [
            (now, folder) for layer in layers for folder in self._own.pop(layer, [])
        ]
        while self._folded and now - self._folded[0][0] >= READER_GRACE_SECONDS:
            self._folded.pop(0)[1].remove()


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List a table's directories that were superseded by compaction but have not been deleted.

    A writer deletes only the directories it created, so these are orphaned after a restart. New reads do not need them.
    """
    layers = [_Layer.named(name) for name in Files(spark).names(f"{path}/commits")]
    superseded = sorted(set(layers) - set(_active_layers(layers)))
    return [
        f"{path}/{subdir}/{layer.name}"
        for layer in superseded
        for subdir in ("commits", "data")
    ]


def _last_commit(layers: list[_Layer]) -> int:
    return layers[-1].last if layers else 0


def _repartition_by_range(rows: DataFrame, sort_by: tuple[str, ...]) -> DataFrame:
    """Range-partition by `sort_by` to enable file skipping. The row hash spreads skewed values across partitions."""
    return (
        rows.repartitionByRange(*sort_by, xxhash64(*rows.columns))
        if sort_by
        else rows.hint("rebalance")
    )


def _active_layers(layers: list[_Layer]) -> list[_Layer]:
    """Return the layers that are not superseded by one with a wider commit range, oldest first."""
    active: list[_Layer] = []
    for layer in sorted(layers, key=lambda layer: (layer.first, -layer.last)):
        if not active or layer.first > active[-1].last:
            active.append(layer)
    return active
