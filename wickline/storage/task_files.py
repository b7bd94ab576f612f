"""Write and delete many small files on executors, on any file system supported by both Spark and PyArrow."""

from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame

from wickline.operators.matrices import register_pickle_by_value
from wickline.session import get_parallelism
from wickline.storage.files import Files


def resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a directory URI from `Files.qualified`."""
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's binary `content` to the file named by `entry` under `folder`. Task retries are idempotent."""
    folder = Files(files_df.sparkSession).qualified(folder)

    def write_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_file_system(folder)
        for batch in batches:
            for entry, content in zip(batch["entry"].to_pylist(), batch["content"]):
                with fs.open_output_stream(f"{path}/{entry}", compression=None) as sink:
                    sink.write(content.as_buffer())
            yield batch.select(["entry"])

    _run_per_file(files_df.select("entry", "content"), write_partition_files)


class OwnedFiles:
    """Files written to a directory by this run, identified by `entry`. Only these files can be deleted."""

    def __init__(self, folder: str, written_df: DataFrame):
        self._folder = Files(written_df.sparkSession).qualified(folder)
        self._made = written_df.select("entry")

    def remove(self, to_delete_df: DataFrame) -> None:
        """Delete the owned files listed in `to_delete_df`, ignoring any that no longer exist."""
        folder = self._folder

        def delete_partition_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, path = resolve_file_system(folder)
            for batch in batches:
                for entry in batch["entry"].to_pylist():
                    with suppress(FileNotFoundError):
                        fs.delete_file(f"{path}/{entry}")
                yield batch

        _run_per_file(
            self._made.join(to_delete_df, "entry", "left_semi"), delete_partition_files
        )


def _run_per_file(files_df: DataFrame, func) -> None:
    """Run `func` at full parallelism regardless of data size, because opening a file costs more than writing it."""
    repartitioned_df = files_df.repartition(
        get_parallelism(files_df.sparkSession), "entry"
    )
    repartitioned_df.mapInArrow(func, "entry string").write.format("noop").mode(
        "append"
    ).save()


register_pickle_by_value(__name__)
