"""Incremental compaction, which keeps the cost of the live chart constant while the feed runs.

Each landed file is merged exactly once into a table of the latest tick per ticker and day. Charts and counts read that
table plus only the files landed since, so compacted files can be deleted.
"""

from collections.abc import Iterator
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from wickline.catalog import query
from wickline.defaults import LIVE_START_DATE
from wickline.functions.candles import CANDLE_COLUMNS
from wickline.functions.dates import iso_date
from wickline.operators.bars import BAR_KEY, build_history_candles
from wickline.operators.latest import latest_per_key
from wickline.operators.pruning import collect_distinct_days, on_days, filter_by_keys
from wickline.sources.streams import StartAt, Topic
from wickline.sources.tables import CANDLE_FIELDS, DAILY_PRICES, TICK_MESSAGES
from wickline.storage.scratch import materialize, create_scratch_folder, scratch_scope
from wickline.storage.table import TableSpec
from wickline.storage.task_files import OwnedFiles
from wickline.streaming.ingest import scan_ingested, start_ingest
from wickline.streaming.runner import AVAILABLE_NOW_TRIGGER

# `versions` counts the ticks merged into a row. Ticks without a ticker or a date are counted under a null key.
_CURRENT_TICKS_SPEC = TableSpec(
    f"ticker string, trade_date date, msg_id bigint, {CANDLE_FIELDS}, versions bigint",
    BAR_KEY,
    sort_by=("trade_date",),
)
_COMPACTED_FILES_SPEC = TableSpec(
    "file_name string, file_millis bigint, compaction bigint", sort_by=("file_millis",)
)

# Micro-batches are written sequentially, so only clock skew can give a later file an earlier timestamp.
_CLOCK_SKEW_MILLIS = 60_000


class CompactedLanding:
    """An ingest landing folder and the store that its files are compacted into.

    A compaction first records its files, then commits their ticks under the same commit number. Files count as
    compacted only once both commits exist. A compaction interrupted between the two is completed by the next one.
    """

    def __init__(self, spark: SparkSession, landing_path: str, store_path: str):
        self._spark, self._landing = spark, landing_path
        self._ticks = _CURRENT_TICKS_SPEC.at(spark, f"{store_path}/ticks")
        self._files = _COMPACTED_FILES_SPEC.at(spark, f"{store_path}/files")

    def current_ticks(self) -> DataFrame:
        """Return the tick with the highest msg_id per ticker and trade_date, with the total `versions` landed."""
        compaction_id, stored = self._ticks.snapshot()
        return _merged(
            stored.unionByName(_to_tick_versions(self._lines_after(compaction_id)))
        )

    def compacted_files(self) -> DataFrame:
        """Return the files whose ticks are in the store. This class no longer needs them, so they can be deleted."""
        return self._files.read().filter(col("compaction") <= self._ticks.last_commit())

    def newer_files(self) -> DataFrame:
        """Return the file_name and file_millis of the files not yet compacted."""
        return (
            self._lines_after(self._ticks.last_commit())
            .select("file_name", "file_millis")
            .distinct()
        )

    def compact(self) -> None:
        """Merge uncompacted files into the store. The cost scales with their line count and the days they affect."""
        if self._files.last_commit() > self._ticks.last_commit():
            self._merge_recorded_files()
        if not (pending_files := self.newer_files()).isEmpty():
            compaction_id = self._ticks.last_commit() + 1
            self._files.commit(
                pending_files.withColumn("compaction", lit(compaction_id)),
                compaction_id,
            )
            self._merge_recorded_files()

    def _merge_recorded_files(self) -> None:
        compaction_id = self._files.last_commit()
        recorded_files = self._files.read().filter(col("compaction") == compaction_id)
        with scratch_scope():
            lines = self._lines_after(compaction_id - 1).join(
                recorded_files, "file_name", "left_semi"
            )
            updates = materialize(_merged(_to_tick_versions(lines)), "new-ticks")
            stored = self._ticks.read().filter(
                on_days("trade_date", collect_distinct_days(updates, "trade_date"))
            )
            self._ticks.commit(
                _merged(
                    updates.unionByName(
                        filter_by_keys(stored, updates, BAR_KEY, "left_semi")
                    )
                ),
                compaction_id,
            )

    def _lines_after(self, compaction_id: int) -> DataFrame:
        """Read the lines not yet compacted as of `compaction_id`. The timestamp filter prunes old files from the scan."""
        compacted = self._files.read().filter(col("compaction") <= compaction_id)
        is_recent = (
            col("file_millis")
            >= (compacted.agg(F.max("file_millis")).first()[0] or 0)
            - _CLOCK_SKEW_MILLIS
        )
        lines = scan_ingested(self._spark, self._landing).filter(is_recent)
        return lines.join(compacted.filter(is_recent), "file_name", "left_anti")


def build_chart_series(
    prices: DataFrame, current_ticks: DataFrame, cutoff: date = LIVE_START_DATE
) -> DataFrame:
    """Return one candle per ticker and day, with the ticker's live row count.

    Live ticks take precedence over the history before `cutoff`.
    """
    combined = current_ticks.unionByName(
        build_history_candles(prices, cutoff), allowMissingColumns=True
    )
    candles = latest_per_key(
        combined.filter(col("ticker").isNotNull()), BAR_KEY, ["msg_id", "row_id"]
    )
    live_rows = coalesce(F.sum("versions").over(Window.partitionBy("ticker")), lit(0))
    series = candles.select(
        *BAR_KEY, "msg_id", *CANDLE_COLUMNS, live_rows.alias("ticker_live_rows")
    )
    return series.filter(col("trade_date").isNotNull())


def run_chart_refresh_loop(
    prices: DataFrame,
    source: Topic | str,
    output: str,
    start_at: StartAt = "latest",
    cutoff: date = LIVE_START_DATE,
) -> Iterator[DataFrame]:
    """Ingest, compact, purge and yield the charts indefinitely. Consume each result before requesting the next.

    A restarted process resumes from the state in `output`. It compacts files left by the previous process but deletes
    only those that its own ingest landed; `CompactedLanding.compacted_files` lists the rest.
    """
    spark = prices.sparkSession
    landing_path = f"{output}/landing"
    landing = CompactedLanding(spark, landing_path, f"{output}/compacted")
    entry = col("file_name").alias("entry")
    while True:
        landing.compact()
        start_ingest(
            spark, source, landing_path, start_at, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
        with scratch_scope():
            new_files = OwnedFiles(
                landing_path, materialize(landing.newer_files().select(entry), "landed")
            )
            landing.compact()
            new_files.remove(landing.compacted_files().select(entry))
        yield build_chart_series(prices, landing.current_ticks(), cutoff)


def _to_tick_versions(lines: DataFrame) -> DataFrame:
    trade_date = iso_date("trade_date").alias("trade_date")
    return lines.select(
        "ticker",
        trade_date,
        "msg_id",
        *CANDLE_COLUMNS,
        lit(1).cast("long").alias("versions"),
    )


def _merged(versions: DataFrame) -> DataFrame:
    latest = latest_per_key(
        versions, BAR_KEY, ["msg_id"], F.sum("versions").alias("all_versions")
    )
    return latest.drop("versions").withColumnRenamed("all_versions", "versions")


@query
def live_chart_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charts served after the feed is ingested, compacted and purged, and the ingest has resumed."""
    output = create_scratch_folder(spark, "upkeep").path
    refreshes = run_chart_refresh_loop(
        DAILY_PRICES.read(spark, data_dir),
        TICK_MESSAGES.path(data_dir),
        output,
        "earliest",
    )
    _, charts_after_resume = islice(refreshes, 2)
    return charts_after_resume
