"""Queries on the live feed's landing zone: tick loading, file audits and ticker coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from wickline.catalog import query
from wickline.functions.columns import first_matching_label
from wickline.sources.landed import (
    OnBadLine,
    validate_files,
    is_ingest_output,
    parse_landed_ticks,
    read_landed_lines,
)
from wickline.sources.lines import is_parquet, list_file_names
from wickline.sources.tables import DAILY_PRICES, LANDED_LINES
from wickline.storage.scratch import materialize


def load_landing(
    spark: SparkSession, path: str, on_bad_line: OnBadLine = "skip_file"
) -> DataFrame:
    """Load typed ticks from a landing directory or its archive. A missing or empty path yields no rows."""
    return parse_landed_ticks(read_landed_lines(spark, path), on_bad_line)


def audit_landing(spark: SparkSession, path: str) -> DataFrame:
    """Validate each file in a landing directory or its archive and count dated lines lost by skipping corrupt files."""
    lines = read_landed_lines(spark, path)
    # The ingest job never leaves empty files, so only other directories need a file listing to detect them.
    if not is_parquet(path) and not is_ingest_output(spark, path):
        lines = lines.unionByName(
            list_file_names(spark, path), allowMissingColumns=True
        )
    lost_lines = when(col("status") == "corrupt", col("dated_lines")).otherwise(0)
    return validate_files(lines).withColumn("lost_lines", lost_lines)


def report_live_status(prices: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the landed row count and feed status for each ticker in `prices`.

    The status is 'LIVE' if the ticker has ticks, 'NO_TICKS' if only other tickers do, and 'WAITING' otherwise.
    A compacted tick counts as `versions` rows.
    """
    row_count = F.sum("versions") if "versions" in ticks.columns else count("*")
    counts = materialize(
        ticks.groupBy("ticker").agg(row_count.alias("count")), "live-rows"
    )
    live_rows = coalesce("count", lit(0))
    status = first_matching_label(
        {"LIVE": live_rows > 0, "NO_TICKS": counts.agg(count("*")).scalar() > 0},
        otherwise="WAITING",
    )
    tickers = prices.filter(col("ticker").isNotNull()).select("ticker").distinct()
    return tickers.join(counts, "ticker", "left").select(
        "ticker", live_rows.alias("live_rows"), status.alias("status")
    )


@query
def load_landed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed ticks for the dashboard, skipping corrupt, empty and undated files."""
    return load_landing(spark, LANDED_LINES.path(data_dir)).drop("msg_id", "written_ts")


@query
def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's validation status and the number of valid lines lost when it is skipped."""
    return audit_landing(spark, LANDED_LINES.path(data_dir))


@query
def live_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the live feed status and landed row count for each ticker in the price history."""
    return report_live_status(
        DAILY_PRICES.read(spark, data_dir),
        load_landing(spark, LANDED_LINES.path(data_dir)),
    )
