"""CSV I/O that round-trips exactly: nulls stay distinct from empty strings, and whitespace and quotes are preserved."""

from pyspark.sql import DataFrame, SparkSession

from wickline.sources.tables import input_exists, create_empty_df
from wickline.storage.files import Files
from wickline.storage.scratch import create_scratch_folder

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An unquoted empty field is read as `nullValue`, i.e. null. With the default of "", a quoted "" would be null too.
_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\0null\0"}


def write_csv_folder(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a directory of CSV files, each with a header."""
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def export_csv_file(df: DataFrame, path: str, order_by: list[str]) -> None:
    """Write a single sorted CSV file, overwriting `path`. This runs in one task, so use for summaries, not raw data."""
    spark = df.sparkSession
    fs = Files(spark)
    staging_folder = create_scratch_folder(spark, "export")
    df.repartition(1).sortWithinPartitions(*order_by).write.mode("append").options(
        **_WRITE_OPTIONS
    ).csv(staging_folder.path)
    (part_file,) = [
        name for name in fs.names(staging_folder.path) if name.endswith(".csv")
    ]
    fs.copy(staging_folder.child(part_file), path)
    staging_folder.remove()


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file or directory written by this module with an explicit schema. A missing path is read as empty."""
    if not input_exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
