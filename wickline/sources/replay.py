"""Replay stored tables as streams, to process a backlog or run a live job on historical data."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from wickline.functions.numbers import floor_divide
from wickline.session import get_parallelism
from wickline.sources.streams import default_batch_bytes, stream_files
from wickline.sources.tables import Table
from wickline.storage.files import Files
from wickline.storage.scratch import create_scratch_folder


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, batch_bytes: int | None = None
) -> DataFrame:
    """Read a stored table as a stream of size-limited micro-batches, in file order."""
    return stream_files(spark, table.path(data_dir), table.schema, batch_bytes)


def replay_in_order(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    order_col: str,
    batch_bytes: int | None = None,
) -> Iterator[DataFrame]:
    """Replay a table's distinct rows in micro-batches ordered by `order_col`, regardless of file order."""
    table_bytes = Files(spark).size(table.path(data_dir))
    num_tasks = get_parallelism(spark)
    num_batches = max(
        1, math.ceil(table_bytes / (batch_bytes or default_batch_bytes(spark)))
    )
    partitioned = (
        table.read(spark, data_dir)
        .distinct()
        .repartitionByRange(num_batches * num_tasks, order_col)
    )
    path = create_scratch_folder(spark, "replay").path
    partitioned.withColumn(
        "portion", floor_divide(spark_partition_id(), num_tasks)
    ).write.parquet(path, "append", "portion")
    return replay_folders(
        spark,
        path,
        [f"portion={batch_no}" for batch_no in range(num_batches)],
        table.schema,
    )


def replay_folders(
    spark: SparkSession, parent_dir: str, subdirs: Sequence[str], schema: str
) -> Iterator[DataFrame]:
    """Yield one stream per folder, with that folder as its next micro-batch. The caller must drain each in turn.

    This keeps ordering independent of file modification times, which have one-second precision on object stores.
    """
    for subdir in subdirs:
        yield spark.readStream.schema(schema).options(
            maxFileAge="36500d", recursiveFileLookup=True
        ).parquet(f"{parent_dir}/{{{subdir}}}")
