"""Subcommands for batch jobs, models and named queries."""

import inspect
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickline.catalog import all_queries
from wickline.cli.arguments import (
    CUTOFF_ARG,
    LANDING_ARG,
    PRICES_ARG,
    PRICES_HELP,
    Command,
    CommandError,
    argument,
    read_required_prices,
    year_range_argument,
)
from wickline.defaults import ANALYSIS_YEARS
from wickline.jobs import (
    change_log,
    deliveries,
    handover,
    housekeeping,
    sector_daily,
    upkeep,
)
from wickline.models import anomalies, forecasts
from wickline.sources.landed import is_ingest_output, read_landed_lines
from wickline.storage.table import list_superseded_folders
from wickline.streaming.ingest import read_ingested

TRAINERS = {
    "volume": forecasts.train_volume_model,
    "spike-risk": forecasts.train_spike_model,
    "close-band": forecasts.train_band_model,
    "anomalies": anomalies.learn_norms,
}
FORECASTERS = {
    "volume": forecasts.forecast_volumes,
    "spike-risk": forecasts.forecast_spike_risk,
    "close-band": forecasts.forecast_close_bands,
}


def aggregate_sectors(
    spark: SparkSession, files: str, folder: str, export: str
) -> None:
    """Write the mean close and total volume per day and sector to a CSV folder and a single CSV file."""
    result = sector_daily.run_sector_daily(spark, files, folder, export)
    if result.folder_error:
        raise CommandError(f"{folder} could not be written; the result is in {export}")


def rebuild_sector_years(
    spark: SparkSession, prices: str, table: str, years: tuple[int, int]
) -> None:
    """Overwrite a range of years in a Parquet table of daily sector aggregates."""
    sector_daily.rebuild_years(read_required_prices(spark, prices), table, years)


def load_prices(spark: SparkSession, files: str, table: str, quarantine: str) -> None:
    """Load CSV files into a typed price history table and quarantine invalid rows."""
    deliveries.load_price_files(spark, files, table, quarantine)


def merge_prices(
    spark: SparkSession, files: str, table: str, prices: str | None
) -> None:
    """Upsert new and restated daily prices from CSV files into a price history table."""
    history_table = deliveries.MERGED_HISTORY_SPEC.at(spark, table)
    if prices:
        deliveries.initialise_history(
            read_required_prices(spark, prices), history_table
        )
    deliveries.upsert_price_files(spark, files, history_table)


def merged_prices(spark: SparkSession, table: str) -> DataFrame:
    """Show the table maintained by `merge-prices`, in the price history schema used by the analyses."""
    return deliveries.as_price_history(deliveries.MERGED_HISTORY_SPEC.at(spark, table))


def log_prices(spark: SparkSession, files: str, prices: str, log: str) -> DataFrame:
    """Log the inserts and updates that CSV files make to a price history, and show the full change log."""
    change_log.update_change_log(read_required_prices(spark, prices), files, log)
    return change_log.read_change_log(spark, log)


def hand_over(spark: SparkSession, landing: str, table: str) -> None:
    """Append closed trading days from ingested ticks to a loaded price history, skipping days already present."""
    handover.append_closed_days(
        read_ingested(spark, landing).withColumnRenamed("msg_id", "tick_id"), table
    )


def compact(spark: SparkSession, landing: str, table: str) -> None:
    """Compact the landing files into a table with one row per ticker and day."""
    housekeeping.compact_landing(spark, landing, table)


def compact_new(spark: SparkSession, landing: str, store: str) -> DataFrame:
    """Incrementally compact new `ingest` output into a store, and list all files that are now safe to delete."""
    if not is_ingest_output(spark, landing):
        raise CommandError(f"{landing} is not the output of `ingest`")
    compacted = upkeep.CompactedLanding(spark, landing, store)
    compacted.compact()
    return compacted.compacted_files()


def list_superseded(spark: SparkSession, table: str) -> None:
    """List the folders of a stored table that were superseded by compaction in earlier runs. Nothing is deleted."""
    for folder in list_superseded_folders(spark, table):
        print(folder)


def plan_purge(
    spark: SparkSession, landing: str, log: str, grace_seconds: int
) -> DataFrame:
    """Log and list the landing files that no longer contain any current records. Nothing is deleted."""
    return housekeeping.record_purge(
        read_landed_lines(spark, landing), log, grace_seconds
    ).filter("purged")


def train(
    spark: SparkSession, kind: str, prices: str, model: str, cutoff: date
) -> None:
    """Train a model on data before the cutoff date and save it."""
    TRAINERS[kind](read_required_prices(spark, prices), model, cutoff)


def forecast(
    spark: SparkSession, kind: str, prices: str, model: str, cutoff: date
) -> DataFrame:
    """Score data on or after the cutoff date with a saved model."""
    return FORECASTERS[kind](read_required_prices(spark, prices), model, cutoff)


def list_queries() -> None:
    """List the named queries."""
    for name, query in all_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def run_query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a named query over a folder of tables."""
    queries = all_queries()
    if name not in queries:
        raise CommandError(f"there is no query {name!r}; `wickline queries` lists them")
    return queries[name](spark, data)


_FILES_ARG = argument("files", "a price CSV file, or a folder of them")
_TABLE_ARG = argument("table", "the table to write")
_MODEL_ARG = argument("model", "the folder of the model")

COMMANDS = (
    Command(
        "sector-daily",
        aggregate_sectors,
        [
            _FILES_ARG,
            argument("folder", "the CSV folder to replace"),
            argument("export", "the CSV file to replace"),
        ],
    ),
    Command(
        "sector-years",
        rebuild_sector_years,
        [PRICES_ARG, _TABLE_ARG, year_range_argument(ANALYSIS_YEARS)],
    ),
    Command(
        "load-prices",
        load_prices,
        [
            _FILES_ARG,
            _TABLE_ARG,
            argument("quarantine", "the table of lines set aside"),
        ],
    ),
    Command(
        "merge-prices",
        merge_prices,
        [
            _FILES_ARG,
            _TABLE_ARG,
            argument("--prices", f"for a new table, {PRICES_HELP}"),
        ],
    ),
    Command(
        "merged-prices",
        merged_prices,
        [argument("table", "the table of `merge-prices`")],
    ),
    Command(
        "log-prices",
        log_prices,
        [_FILES_ARG, PRICES_ARG, argument("log", "the table of the change log")],
    ),
    Command("hand-over", hand_over, [LANDING_ARG, _TABLE_ARG]),
    Command("compact", compact, [LANDING_ARG, _TABLE_ARG]),
    Command(
        "compact-new",
        compact_new,
        [LANDING_ARG, argument("store", "the folder of the compacted ticks")],
    ),
    Command(
        "superseded",
        list_superseded,
        [argument("table", "the folder of a stored table")],
    ),
    Command(
        "plan-purge",
        plan_purge,
        [
            LANDING_ARG,
            argument("log", "the table that records superseded files"),
            argument(
                "--grace-seconds",
                "spare newer files",
                type=int,
                default=housekeeping.PURGE_GRACE_SECONDS,
            ),
        ],
    ),
    Command(
        "train",
        train,
        [
            argument("kind", "what to learn", choices=TRAINERS),
            PRICES_ARG,
            _MODEL_ARG,
            CUTOFF_ARG,
        ],
    ),
    Command(
        "forecast",
        forecast,
        [
            argument("kind", "what to forecast", choices=FORECASTERS),
            PRICES_ARG,
            _MODEL_ARG,
            CUTOFF_ARG,
        ],
    ),
    Command("queries", list_queries, []),
    Command(
        "query",
        run_query,
        [argument("name", "the query"), argument("data", "the folder of tables")],
    ),
)
