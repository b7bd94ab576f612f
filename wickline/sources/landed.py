"""Read and validate the JSON Lines files that the ingest stream writes to the landing folder. Some may be corrupt."""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, regexp_extract, when

from wickline.functions.candles import CANDLE_COLUMNS
from wickline.functions.columns import first_matching_label, has_text
from wickline.functions.dates import iso_date
from wickline.functions.json_text import is_plain_object, parse_json_object
from wickline.operators.parsing import with_parsed
from wickline.sources.lines import read_lines, scan_lines
from wickline.sources.messages import with_tick_fields
from wickline.sources.tables import LANDED_LINES
from wickline.storage.files import Files, get_checkpoint_path
from wickline.storage.scratch import materialize

# For each ticker and day, the last line in this sort order is the latest record. The ingest stream writes a
# micro-batch's files in parallel, so file timestamps do not reflect message order; other files have no msg_id.
LANDING_ORDER = ("msg_id", "written_ts", "line_id")

OnBadLine = Literal["skip_file", "skip_line"]


def is_ingest_output(spark: SparkSession, path: str) -> bool:
    """Return whether a landing folder was written by this library's ingest stream."""
    return Files(spark).exists(get_checkpoint_path(path))


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a landing folder or its archive. Return an empty DataFrame if the path is missing.

    In ingest stream output, each line starts with its msg_id, which is extracted as a column and reused as line_id.
    The sink's metadata log still lists purged files, so missing files are ignored.
    """
    if not is_ingest_output(spark, path):
        return read_lines(spark, path, LANDED_LINES)
    msg_id = regexp_extract("line_text", r'^\{"msg_id":(-?\d+)', 1).try_cast("bigint")
    lines = scan_lines(spark, path, ignoreMissingFiles=True).withColumnRenamed(
        "file_ts", "written_ts"
    )
    return lines.select(
        msg_id.alias("line_id"),
        "file_name",
        "written_ts",
        "line_text",
        msg_id.alias("msg_id"),
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's line_count, bad_lines, dated_lines and `status` ('accepted' or the rejection reason)."""
    text_to_parse = when(~col("is_plain") & has_text("line_text"), col("line_text"))
    classified = lines.withColumn(
        "is_plain", is_plain_object("line_text", "Date")
    ).withColumn("unusual", text_to_parse)
    # Parse Date as a variant to distinguish an explicit null from a missing field.
    counts = (
        with_parsed(classified, "tick", parse_json_object("unusual", "Date variant"))
        .groupBy("file_name")
        .agg(
            count_if(col("is_plain") | col("unusual").isNotNull()).alias("line_count"),
            count_if(col("unusual").isNotNull() & col("tick").isNull()).alias(
                "bad_lines"
            ),
            count_if(col("is_plain") | col("tick.Date").isNotNull()).alias(
                "dated_lines"
            ),
        )
    )
    rejection_rules = {
        "ignored": ~_is_tick_file(),
        "empty": col("line_count") == 0,
        "corrupt": col("bad_lines") > 0,
        "no_date": col("dated_lines") == 0,
    }
    return counts.withColumn(
        "status", first_matching_label(rejection_rules, otherwise="accepted")
    )


def parse_landed_ticks(
    lines: DataFrame, on_bad_line: OnBadLine = "skip_file"
) -> DataFrame:
    """Parse each object in the `.json` files into a typed tick. Invalid dates and numbers become null without failing.

    'skip_file' matches the dashboard: it drops any file that has a malformed line or no Date field at all.
    'skip_line' drops only the malformed lines.
    """
    if on_bad_line not in ("skip_file", "skip_line"):
        raise ValueError(
            f"on_bad_line must be 'skip_file' or 'skip_line', not {on_bad_line!r}"
        )
    if "msg_id" not in lines.columns:
        lines = lines.withColumn("msg_id", lit(None).cast("bigint"))
    lines = lines.filter(_is_tick_file())
    if on_bad_line == "skip_file":
        # Materialize the list so Spark knows its size and can broadcast it when small, avoiding a shuffle of the lines.
        rejected_files = (
            validate_files(lines)
            .filter(col("status") != "accepted")
            .select("file_name")
        )
        lines = lines.join(
            materialize(rejected_files, "skipped-files"), "file_name", "left_anti"
        )
    return (
        with_tick_fields(lines, "line_text")
        .filter("is_object")
        .withColumn("trade_date", iso_date("trade_date"))
        .select(*LANDING_ORDER, "file_name", "trade_date", "ticker", *CANDLE_COLUMNS)
    )


def filter_chartable_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null ticker and trade date, both of which are required for charting."""
    return ticks.filter(col("ticker").isNotNull() & col("trade_date").isNotNull())


def _is_tick_file() -> Column:
    return col("file_name").endswith(".json")
