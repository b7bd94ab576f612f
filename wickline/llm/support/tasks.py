"""Helpers for running this package's Python code in Spark tasks, on Arrow batches of bounded size."""

import ctypes
import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import wickline
from wickline.llm.support.arrays import slice_by_weight
from wickline.session import set_defaults
from wickline.storage.files import Files, OwnFolder
from wickline.storage.scratch import get_scratch_root

# Bytes of text processed per slice. Arrays of this size fit in the CPU cache.
SLICE_BYTES = 1 << 18

# Optional key in a text function's result that maps each output row to the index of its input text.
SOURCE_ROW = "source_row"

_LIBRARY_ARCHIVE = "wickline.zip"

# Lower Spark's 64 MB default, because several copies of each batch are held off-heap, in the JVM and in Python.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
_LARGE_GROUP_BYTES = 1 << 20


def distribute_library(spark: SparkSession) -> None:
    """Zip the library and ship it to the executors, unless it has already been added to the application."""
    if any(
        file.endswith(f"/{_LIBRARY_ARCHIVE}") for file in spark.sparkContext.listFiles
    ):
        return
    package_dir = Path(wickline.__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    fs = Files(spark)
    folder = OwnFolder(
        fs, f"{get_scratch_root(spark)}/wickline-code-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    fs.create(folder.child(_LIBRARY_ARCHIVE), buffer.getvalue())
    spark.sparkContext.addPyFile(folder.child(_LIBRARY_ARCHIVE))


def to_utf8_bytes(text_column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(text_column).cast("string"), lit("")).cast("binary")


def map_batches(
    rows: DataFrame, function: Callable, schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` with this library shipped to the executors. Defaults the session to small Arrow batches."""
    distribute_library(rows.sparkSession)
    set_defaults(rows.sparkSession, _ARROW_BATCH_CONF)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _release_unused_memory()

    return rows.mapInArrow(_copy_function_name(function, map_partition), schema)


def map_groups(
    rows: DataFrame, keys: list[str], function: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply `function`, which returns a dict of columns, to each group. The caller must bound the group size."""
    distribute_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_group(group: pa.Table) -> pa.Table:
        result = pa.table(function(group), arrow_schema)
        if group.nbytes >= _LARGE_GROUP_BYTES:
            _release_unused_memory()
        return result

    return rows.groupBy(*keys).applyInArrow(
        _copy_function_name(function, map_group), schema
    )


def map_texts(
    rows: DataFrame,
    text_column: str,
    passthrough: list[Column],
    function: Callable[[list[str]], dict],
    schema: str,
) -> DataFrame:
    """Apply `function` to batches of texts and return the `passthrough` columns followed by its output columns.

    `function` returns a dict of columns with one row per text, or any number of rows if it includes `SOURCE_ROW`. Null
    texts are passed as empty strings, and invalid UTF-8 is decoded to replacement characters.
    """
    input_df = rows.select(*passthrough, to_utf8_bytes(text_column).alias("_text"))
    result_schema = StructType.fromDDL(schema)
    output_schema = StructType(input_df.schema.fields[:-1] + result_schema.fields)
    fields = list(to_arrow_schema(result_schema))
    names = output_schema.names

    def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_weight(
                pc.binary_length(batch["_text"]).to_numpy(), SLICE_BYTES
            ):
                *columns, texts = batch[chunk].columns
                result = function(
                    [text.decode(errors="replace") for text in texts.to_pylist()]
                )
                if SOURCE_ROW in result:
                    columns = [
                        column.take(pa.array(result[SOURCE_ROW], pa.int64()))
                        for column in columns
                    ]
                yield pa.record_batch(
                    columns
                    + [pa.array(result[field.name], field.type) for field in fields],
                    names,
                )

    return map_batches(
        input_df, _copy_function_name(function, map_slices), output_schema
    )


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Python workers are reused across stages and would retain their peak usage."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def _copy_function_name(function: Callable, wrapper: Callable) -> Callable:
    """Name `wrapper` after `function`, so that query plans show the wrapped function."""
    wrapper.__name__ = getattr(function, "func", function).__name__.lstrip("_")
    return wrapper
