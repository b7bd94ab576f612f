"""The batch layer: mean close and total volume per day and sector, published for the dashboard."""

import logging
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wickline.catalog import query
from wickline.defaults import ANALYSIS_YEARS
from wickline.functions.dates import within_years
from wickline.plans.sectors import sector_days, summarize_sectors
from wickline.sources.lines import read_line_texts
from wickline.sources.price_csv import parse_price_lines, unpack_price_lines
from wickline.sources.tables import (
    DAILY_PRICES,
    PRICE_LINES,
    create_empty_df,
    read_parquet,
    require_input,
)
from wickline.storage.csv_files import export_csv_file, read_csv, write_csv_folder
from wickline.storage.files import Files
from wickline.storage.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)

# Maps each published column to its CSV header.
RESULT_HEADERS = {
    "date_only": "Date_Only",
    "sector": "Sector",
    "avg_close_price": "Avg_Close_Price",
    "total_volume": "Total_Volume",
}
_RESULT_SCHEMA = (
    "date_only date, sector string, avg_close_price double, total_volume bigint"
)
_YEAR_SCHEMA = f"{_RESULT_SCHEMA}, row_count bigint"


@dataclass(frozen=True)
class PublishResult:
    """The output paths of a run. `folder_error` holds the exception if writing the folder failed."""

    export_path: str
    folder_path: str
    folder_error: Exception | None


def run_sector_daily(
    spark: SparkSession, input_path: str, folder_path: str, export_path: str
) -> PublishResult:
    """Aggregate price CSV files and write the result to a CSV folder and a single CSV file sorted by day and sector.

    The folder's file system may be unavailable. In that case the error is logged and returned, and the export still runs.
    """
    records = parse_price_lines(
        read_line_texts(spark, require_input(spark, input_path))
    )
    daily = materialize(_with_csv_headers(sector_days(records)), "sector-days")
    folder_error = None
    try:
        write_csv_folder(daily, folder_path)
    except (Py4JJavaError, PySparkException) as error:
        log.error("could not write the sector-days to %s: %s", folder_path, error)
        folder_error = error
    export_csv_file(daily, export_path, order_by=["Date_Only", "Sector"])
    return PublishResult(export_path, folder_path, folder_error)


def store_sector_days(daily: DataFrame, folder_path: str) -> None:
    """Overwrite a CSV folder with daily sector aggregates."""
    write_csv_folder(_with_csv_headers(daily), folder_path)


def read_sector_days(spark: SparkSession, path: str) -> DataFrame:
    """Read daily sector aggregates from a published CSV folder or file. Return no rows if the path is missing."""
    return read_csv(spark, path, _RESULT_SCHEMA)


def summarise_stored_sector_days(
    spark: SparkSession, path: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Summarise the published daily aggregates per sector, optionally within a date range."""
    return summarize_sectors(read_sector_days(spark, path), start, end)


def rebuild_years(
    prices: DataFrame, table_path: str, years: tuple[int, int] = ANALYSIS_YEARS
) -> None:
    """Overwrite only the partitions in the `years` range of a Parquet table of daily sector aggregates."""
    spark = prices.sparkSession
    daily = sector_days(prices.filter(within_years("trade_ts", years))).withColumn(
        "trade_year", F.year("date_only")
    )
    target_partitions = {f"trade_year={year}" for year in range(years[0], years[1] + 1)}
    stale_partitions = target_partitions.intersection(Files(spark).names(table_path))
    if stale_partitions:
        # Dynamic overwrite only replaces partitions that receive rows; the rest of the range must be emptied explicitly.
        daily = materialize(daily, "sector-days")
        stale_partitions -= {
            f"trade_year={row.trade_year}"
            for row in daily.select("trade_year").distinct().collect()
        }

    writer = daily.hint("rebalance", "trade_year").write.partitionBy("trade_year")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        table_path
    )
    for partition in stale_partitions:
        create_empty_df(spark, _YEAR_SCHEMA).write.mode("overwrite").parquet(
            f"{table_path}/{partition}"
        )


def read_year_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the daily sector aggregates written by `rebuild_years`."""
    return read_parquet(spark, table_path, _YEAR_SCHEMA)


def _with_csv_headers(daily: DataFrame) -> DataFrame:
    return daily.select(
        *[col(name).alias(header) for name, header in RESULT_HEADERS.items()]
    )


@query
def sector_daily_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job end to end, from source CSV files to published daily sector aggregates."""
    scratch = create_scratch_folder(spark, "sector-daily")
    unpack_price_lines(PRICE_LINES.read(spark, data_dir), scratch.child("delivered"))
    result = run_sector_daily(
        spark,
        scratch.child("delivered"),
        scratch.child("result"),
        scratch.child("result.csv"),
    )
    return read_sector_days(spark, result.export_path)


@query
def sector_range_summary(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute mean price and total volume per sector over a date range from the stored daily aggregates."""
    path = create_scratch_folder(spark, "sector-summary").child("result")
    store_sector_days(sector_days(DAILY_PRICES.read(spark, data_dir)), path)
    return summarise_stored_sector_days(spark, path, start, end)


@query
def sector_daily_history_years(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = ANALYSIS_YEARS
) -> DataFrame:
    """Rebuild and return the stored daily sector aggregates for 2020 to 2023 from the typed price history."""
    path = create_scratch_folder(spark, "sector-years").child("table")
    rebuild_years(DAILY_PRICES.read(spark, data_dir), path, years)
    return read_year_table(spark, path)
