"""Read text files as one row per line: line_id, file_name, file modification time and line_text.

Jobs that read text accept either the raw files or a Parquet archive of their lines. An archive has the same
columns and a path that ends in `.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    row_number,
    substring_index,
    url_decode,
)

from wickline.operators.ordering import row_number_in_partition
from wickline.sources.tables import Table, input_exists, create_empty_df, read_parquet
from wickline.storage.scratch import materialize

# Number of low bits in a line_id that hold the position within the file. The high bits hold the file number.
_POSITION_BITS = 40


def is_parquet(path: str) -> bool:
    """Return whether a path refers to a Parquet table rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession, path: str, table: Table, across_files: bool = True
) -> DataFrame:
    """Read lines from a file, folder or archive using the schema of `table`. Return no rows if the path is missing.

    In a folder, line_id increases within each file and across files, ordered by modification time and name. If
    `across_files` is false, it restarts in each file and is therefore independent of which other files are read.
    """
    if is_parquet(path):
        return read_parquet(spark, path, table.schema)
    empty_df = create_empty_df(spark, table.schema)
    if not input_exists(spark, path):
        return empty_df
    lines = _with_line_id(scan_lines(spark, path), by_file_alone=not across_files)
    if across_files:
        id_offset = (col("file_no") - 1) * (1 << _POSITION_BITS)
        lines = lines.join(_assign_file_numbers(spark, path), "file_path").withColumn(
            "line_id", id_offset + col("line_id")
        )
    return lines.select("line_id", "file_name", "file_ts", "line_text").toDF(
        *empty_df.columns
    )


def scan_lines(spark: SparkSession, path: str, **options: bool) -> DataFrame:
    """Read unnumbered lines from a file or folder, with file metadata and the byte offset of their input split."""
    return (
        spark.read.options(**options)
        .text(path)
        .select(
            _decode_file_name(col("_metadata.file_name")).alias("file_name"),
            col("_metadata.file_modification_time").alias("file_ts"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            col("value").alias("line_text"),
        )
    )


def read_line_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read only line_text, without a shuffle, for jobs that do not depend on line order or file boundaries."""
    if is_parquet(path) or not input_exists(spark, path):
        return read_parquet(spark, path, "line_text string")
    return spark.read.text(path).select(col("value").alias("line_text"))


def list_file_names(spark: SparkSession, path: str) -> DataFrame:
    """Return the file_name of every file in a folder, including empty files, which a scan skips."""
    if not input_exists(spark, path):
        return create_empty_df(spark, "file_name string")
    # Reuse the file listing Spark builds to plan a scan. Convert it inside the JVM to avoid a Python round trip.
    paths = spark._jvm.scala.Predef.genericWrapArray(
        spark.read.text(path)._jdf.inputFiles()
    ).toSeq()
    listing = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark).select(
        _decode_file_name(substring_index("value", "/", -1)).alias("file_name")
    )


def _with_line_id(lines: DataFrame, by_file_alone: bool) -> DataFrame:
    """Add line_id as the split's byte offset plus a row number, so no task has to read a whole file.

    IDs increase because a split has no more lines than bytes. Numbering rows per partition avoids a shuffle, but
    requires that only a file's last split shares a partition with others. That holds unless partition count is capped.
    """
    lines = lines.withColumn("position", row_number_in_partition())
    position = col("position")
    if by_file_alone or lines.sparkSession.conf.get(
        "spark.sql.files.maxPartitionNum", None
    ):
        position = row_number().over(
            Window.partitionBy("file_path", "file_block_start").orderBy("position")
        )
    return lines.withColumn("line_id", col("file_block_start") + position)


def _assign_file_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Number files by modification time and path. The listing already fits on the driver, so one task can sort it."""
    listing = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", "modificationTime")
    )
    file_no = (
        row_number()
        .over(Window.orderBy("modificationTime", "file_path"))
        .alias("file_no")
    )
    return materialize(listing.select("file_path", file_no), "file-numbers")


def _decode_file_name(name: Column) -> Column:
    return url_decode(replace(name, lit("+"), lit("%2B")))
