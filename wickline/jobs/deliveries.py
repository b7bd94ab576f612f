"""Ingest delivered price files, either as a full load of the history or as an upsert into an existing one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, xxhash64, year

from wickline.catalog import query
from wickline.functions.candles import PRICE_COLUMNS
from wickline.functions.dates import utc_day
from wickline.functions.numbers import finite
from wickline.operators.bars import BAR_KEY, daily_bars
from wickline.operators.latest import latest_per_key
from wickline.operators.pruning import collect_distinct_days, on_days
from wickline.sources.lines import read_lines
from wickline.sources.price_csv import PRICE_FILE_FIELDS, parse_price_lines
from wickline.sources.tables import (
    DAILY_PRICES,
    PRICE_FIELDS,
    PRICE_LINES,
    input_exists,
    read_parquet,
)
from wickline.storage.scratch import materialize, create_scratch_folder
from wickline.storage.table import StoredTable, TableSpec

_FIELDS = tuple(PRICE_FILE_FIELDS.values())
_NON_KEY_FIELDS = tuple(name for name in _FIELDS if name not in BAR_KEY)
_QUARANTINE_SCHEMA = "line_id bigint, file_name string, reason string, line_text string"

# Rows from the initial load have a null delivery timestamp, so any delivered record replaces them.
MERGED_HISTORY_SPEC = TableSpec(
    "ticker string, trade_date date, trade_ts timestamp_ltz, company_name string, sector string, industry string, "
    f"{PRICE_FIELDS}, adj_close double, volume bigint, "
    "outcome string, delivered_ts timestamp_ltz, line_id bigint, file_name string",
    keys=BAR_KEY,
    order=("delivered_ts", "line_id", "file_name"),
    sort_by=("trade_date",),
)


def load_price_files(
    spark: SparkSession, input_path: str, table_path: str, quarantine_path: str
) -> None:
    """Overwrite the price history with records from CSV files, partitioned by year and using line_id as row_id.

    Invalid lines are quarantined with their file name, rejection reason and raw text. If the input
    is missing, both tables are left unchanged.
    """
    if not input_exists(spark, input_path):
        return
    records = parse_price_lines(read_lines(spark, input_path, PRICE_LINES))
    is_valid = col("reason").isNull()
    records = records.withColumn(
        "line_text", when(~is_valid, col("line_text"))
    ).persist()
    try:
        history = records.filter(is_valid).select(
            col("line_id").alias("row_id"),
            *_FIELDS,
            year(utc_day("trade_ts")).alias("trade_year"),
        )
        writer = history.write.partitionBy("trade_year").option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(table_path)
        rejected = records.filter(~is_valid).select(
            "line_id", "file_name", "reason", "line_text"
        )
        rejected.hint("rebalance").write.mode("overwrite").parquet(quarantine_path)
    finally:
        records.unpersist()


def read_quarantined_lines(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Read the lines quarantined by `load_price_files`."""
    return read_parquet(spark, quarantine_path, _QUARANTINE_SCHEMA)


def initialise_history(prices: DataFrame, table: StoredTable) -> None:
    """Load the latest row per ticker and day into an empty table. An already loaded table is left unchanged."""
    bars = daily_bars(prices, _NON_KEY_FIELDS).withColumns(
        {
            **{name: finite(name) for name in (*PRICE_COLUMNS, "adj_close")},
            "outcome": lit("kept"),
            **dict.fromkeys(MERGED_HISTORY_SPEC.order, lit(None)),
        }
    )
    table.commit(bars, 0)


def upsert_price_files(
    spark: SparkSession, input_path: str, table: StoredTable
) -> None:
    """Upsert price file records in one commit.

    The latest delivered record per ticker and day replaces the whole row, so files may be applied twice or out of
    order. Its outcome is 'replaced' if the key was in the initial load, and 'inserted' otherwise.
    """
    records = parse_price_lines(
        read_lines(spark, input_path, PRICE_LINES, across_files=False)
    )
    versions = records.filter(col("reason").isNull()).select(
        *_FIELDS, *MERGED_HISTORY_SPEC.order, utc_day("trade_ts").alias("trade_date")
    )
    incoming = materialize(
        latest_per_key(versions, BAR_KEY, MERGED_HISTORY_SPEC.order), "deliveries"
    )
    existing = table.read().filter(
        on_days("trade_date", collect_distinct_days(incoming, "trade_date"))
    )
    initial_load_keys = existing.filter(col("outcome") != "inserted").select(
        *BAR_KEY, lit("replaced").alias("outcome")
    )
    changes = incoming.join(initial_load_keys, list(BAR_KEY), "left").fillna(
        {"outcome": "inserted"}
    )
    table.commit(changes)
    table.compact_if_due()


def as_price_history(table: StoredTable) -> DataFrame:
    """Read a merged history with the schema the analyses expect. Keys are unique, so row_id is only a tiebreaker."""
    return table.read().select(xxhash64(*BAR_KEY).alias("row_id"), *_FIELDS)


@query
def load_price_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered record as loaded into the typed history, or the reason it was quarantined."""
    scratch_dir = create_scratch_folder(spark, "load-prices")
    load_price_files(
        spark,
        PRICE_LINES.path(data_dir),
        DAILY_PRICES.path(scratch_dir.path),
        scratch_dir.child("quarantine"),
    )
    loaded = DAILY_PRICES.read(spark, scratch_dir.path).select(
        col("row_id").alias("line_id"),
        utc_day("trade_ts").alias("trade_date"),
        *[name for name in _FIELDS if name != "trade_ts"],
    )
    rejected = read_quarantined_lines(spark, scratch_dir.child("quarantine")).select(
        "line_id", "reason"
    )
    return rejected.unionByName(loaded, allowMissingColumns=True)


@query
def upsert_price_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history after upserting new and restated records from the delivered files."""
    table = MERGED_HISTORY_SPEC.at(
        spark, create_scratch_folder(spark, "merged-history").path
    )
    initialise_history(DAILY_PRICES.read(spark, data_dir), table)
    upsert_price_files(spark, PRICE_LINES.path(data_dir), table)
    return table.read().select(
        *BAR_KEY, "sector", "close_price", "volume", "outcome", "line_id"
    )
