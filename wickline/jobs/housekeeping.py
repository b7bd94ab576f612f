"""Landing folder maintenance: compact ticks into a table and purge superseded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    left,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
)

from wickline.catalog import query
from wickline.functions.candles import CANDLE_COLUMNS
from wickline.functions.columns import has_text
from wickline.functions.dates import MICROS_PER_SECOND, micros_between
from wickline.functions.numbers import floor_divide
from wickline.operators.bars import BAR_KEY
from wickline.operators.latest import latest_per_key
from wickline.sources.landed import (
    LANDING_ORDER,
    parse_landed_ticks,
    filter_chartable_ticks,
    read_landed_lines,
)
from wickline.sources.tables import (
    CANDLE_FIELDS,
    LANDED_LINES,
    select_schema_columns,
    input_exists,
    read_parquet,
)
from wickline.storage.files import OwnFolder
from wickline.storage.scratch import materialize, create_scratch_folder
from wickline.storage.table import TableSpec
from wickline.storage.task_files import OwnedFiles, write_files

PURGE_GRACE_SECONDS = 60

# Records every superseded file so that deletions can be audited or retried.
PURGE_LOG_SPEC = TableSpec(
    "file_name string, file_ts timestamp_ltz, line_count bigint", keys=("file_name",)
)

_MAX_LINES_PER_PART = 1 << 16
_COMPACTED_SCHEMA = f"ticker string, trade_date date, trade_month string, line_id bigint, {CANDLE_FIELDS}, version_count bigint"


def current_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` of the latest valid line per ticker and day, with the number of valid lines as version_count.

    Malformed lines are skipped individually, so the rest of their file is still processed.
    """
    ticks = filter_chartable_ticks(parse_landed_ticks(lines, "skip_line")).select(
        *BAR_KEY, *LANDING_ORDER, *columns
    )
    return latest_per_key(
        ticks, BAR_KEY, LANDING_ORDER, count("*").alias("version_count")
    )


def compact_landing(spark: SparkSession, landing_path: str, table_path: str) -> None:
    """Overwrite a Parquet table, partitioned by trade_month, with the latest tick per ticker and day.

    The table is left unchanged if the landing folder does not exist.
    """
    if not input_exists(spark, landing_path):
        return
    latest = current_lines(read_landed_lines(spark, landing_path), *CANDLE_COLUMNS)
    ticks = latest.withColumn(
        "trade_month", left(col("trade_date").cast("string"), lit(len("yyyy-MM")))
    )
    # Rebalance so that small partitions get a single file and large ones are split across tasks.
    writer = (
        select_schema_columns(ticks, _COMPACTED_SCHEMA)
        .hint("rebalance", "trade_month")
        .write.partitionBy("trade_month")
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        table_path
    )


def read_compacted(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by `compact_landing`."""
    return read_parquet(spark, table_path, _COMPACTED_SCHEMA)


def plan_purge(lines: DataFrame, grace_seconds: int = PURGE_GRACE_SECONDS) -> DataFrame:
    """Flag each file for purging if it has no current lines and is over `grace_seconds` older than the newest file."""
    files = lines.groupBy("file_name").agg(
        F.max("written_ts").alias("file_ts"),
        count_if(has_text("line_text")).alias("line_count"),
    )
    current_counts = (
        current_lines(lines, "file_name")
        .groupBy("file_name")
        .agg(count("*").alias("current_lines"))
    )
    files = materialize(
        files.join(current_counts, "file_name", "left").fillna({"current_lines": 0}),
        "landed-files",
    )
    age = micros_between("file_ts", files.agg(F.max("file_ts")).scalar())
    return files.withColumn(
        "purged",
        (col("current_lines") == 0) & (age > grace_seconds * MICROS_PER_SECOND),
    )


def record_purge(
    lines: DataFrame, log_path: str, grace_seconds: int = PURGE_GRACE_SECONDS
) -> DataFrame:
    """Record purgeable files in the log at `log_path` and return the full plan. No files are deleted."""
    plan = plan_purge(lines, grace_seconds)
    PURGE_LOG_SPEC.at(lines.sparkSession, log_path).commit(plan.filter("purged"))
    return plan


class RestoredLanding:
    """A landing folder of JSON Lines files restored from an archive by this run, and therefore safe to purge.

    File names are hashed to prevent path traversal, and very large files are restored in parts. The original file
    name and each line's id and timestamp cannot be stored in the file, so they are kept in a separate metadata table.
    """

    def __init__(self, lines: DataFrame, folder: OwnFolder):
        self._spark = lines.sparkSession
        self._path = folder.path
        suffix = when(col("file_name").endswith(".json"), "json").otherwise("other")
        entry = concat_ws(
            ".",
            sha2("file_name", 256),
            floor_divide("line_id", _MAX_LINES_PER_PART),
            suffix,
        )
        # JSON treats tabs like line breaks: both are whitespace between values and invalid inside a string.
        text = regexp_replace(coalesce("line_text", lit("")), "[\r\n]", "\t").alias(
            "text"
        )
        sorted_lines = sort_array(
            collect_list(struct("line_id", "written_ts", text))
        ).alias("lines")
        files = materialize(
            lines.groupBy(entry.alias("entry"), "file_name").agg(sorted_lines),
            "archived-files",
        )
        content = concat(array_join("lines.text", "\n"), lit("\n")).cast("binary")
        write_files(files.withColumn("content", content), folder.path)
        self._labels = files.select(
            "entry", "file_name", "lines.line_id", "lines.written_ts"
        )
        self._own_files = OwnedFiles(folder.path, files)

    def lines(self) -> DataFrame:
        """Read the lines currently in the folder."""
        contents = self._spark.read.text(self._path, wholetext=True).withColumn(
            "entry", col("_metadata.file_name")
        )
        files = contents.join(self._labels, "entry")
        files = files.withColumn(
            "line_text", F.slice(split("value", "\n"), 1, size("line_id"))
        )
        return files.select(
            "file_name", inline(arrays_zip("line_id", "written_ts", "line_text"))
        )

    def remove(self, files: DataFrame) -> None:
        """Delete the named files on the executors, skipping any that no longer exist."""
        self._own_files.remove(self._labels.join(files, "file_name", "left_semi"))


def purge_superseded_files(
    landing: RestoredLanding, log_path: str, grace_seconds: int = PURGE_GRACE_SECONDS
) -> DataFrame:
    """Log the superseded files in a landing folder, delete every logged file, and return the plan.

    Deleting a superseded file does not affect which other files are purgeable, so an interrupted purge can be rerun.
    """
    plan = record_purge(landing.lines(), log_path, grace_seconds)
    purge_log = PURGE_LOG_SPEC.at(plan.sparkSession, log_path).read()
    # Also join on timestamp and line count: a file rewritten under a logged name is a different file.
    landing.remove(
        plan.join(purge_log, ["file_name", "file_ts", "line_count"], "left_semi")
    )
    return plan


@query
def compact_landed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small landed files into a table with one row per ticker and day."""
    table_path = create_scratch_folder(spark, "compaction").child("ticks")
    compact_landing(spark, LANDED_LINES.path(data_dir), table_path)
    return read_compacted(spark, table_path)


@query
def purge_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files and flag those purged for not containing the latest tick of any ticker and day."""
    landing = RestoredLanding(
        LANDED_LINES.read(spark, data_dir), create_scratch_folder(spark, "landing")
    )
    return purge_superseded_files(
        landing, create_scratch_folder(spark, "purge-log").path
    )
