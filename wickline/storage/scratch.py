"""Scratch space in the cluster's shared checkpoint directory, where data survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wickline.session import defaults_applied, is_single_machine
from wickline.storage.files import Files, OwnFolder

# Shuffle files are not needed once a result is materialized, but by default Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[OwnFolder]] = ContextVar("made_in_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wickline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Create a shared scratch directory. Lazy DataFrames may read it, so it is kept until scope or application exit."""
    folder = OwnFolder(
        Files(spark), f"{get_scratch_root(spark)}/wickline-{label}-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block. Intended for long-running applications.

    Results must be collected or written inside the block.
    """
    folders: list[OwnFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint, and also provides column pruning and size statistics downstream.
    """
    return _write_and_reload(create_scratch_folder(df.sparkSession, label), df)


def materialize_result(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope():
        return _write_and_reload(folder, compute())


def _write_and_reload(folder: OwnFolder, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    with defaults_applied(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.mode("append").parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)
