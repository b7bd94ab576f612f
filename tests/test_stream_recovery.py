"""Tests that streaming results match the reference SQL regardless of micro-batch boundaries, crashes and restarts."""

from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import append_parquet_file, tick
from tests.comparing import assert_same_table, run_sql
from wickline.catalog import load_reference_sql
from wickline.sources.replay import stream_table, replay_in_order
from wickline.sources.tables import (
    DAILY_PRICES,
    LIVE_TICKS,
    TICK_MESSAGES,
    VIEW_REQUESTS,
    Table,
)
from wickline.storage.table import StoredTable
from wickline.streaming import (
    chart_updates,
    ingest,
    sector_upserts,
    sequence,
    serving,
    vwap,
    windows,
)
from wickline.streaming.runner import AVAILABLE_NOW_TRIGGER


class Job(NamedTuple):
    start: Callable
    read: Callable
    streams: tuple[Table, ...] = (LIVE_TICKS,)
    needs_history: bool = False
    needs_order: bool = False


def read_upserted_sectors(spark, output):
    return sector_upserts.read_streamed_sector_days(spark, output).withColumnRenamed(
        "trade_date", "date_only"
    )


JOBS = {
    "stream_ingest_ticks": Job(
        ingest.start_ingest, ingest.read_ingested, (TICK_MESSAGES,)
    ),
    "stream_validate_ticks": Job(
        ingest.start_validation, ingest.read_verdicts, (TICK_MESSAGES,)
    ),
    "stream_tick_rate": Job(windows.start_tick_rate, windows.read_tick_rate),
    "stream_most_active": Job(windows.start_most_active, windows.read_most_active),
    "stream_minute_candles": Job(
        windows.start_minute_candles, windows.read_minute_candles
    ),
    "stream_sliding_volatility": Job(
        windows.start_sliding_volatility, windows.read_sliding_volatility
    ),
    "stream_ticker_sessions": Job(windows.start_sessions, windows.read_sessions),
    "stream_vwap": Job(vwap.start_vwap, vwap.read_vwap),
    "stream_refresh_series": Job(
        serving.start_series_refresh, serving.read_series, needs_history=True
    ),
    "stream_quote_board": Job(serving.start_quote_board, serving.read_quote_board),
    "stream_sector_daily_upsert": Job(
        sector_upserts.start_sector_upsert, read_upserted_sectors, (DAILY_PRICES,)
    ),
    "stream_live_sector_daily": Job(
        sector_upserts.start_live_sectors,
        sector_upserts.read_streamed_sector_days,
        needs_history=True,
    ),
    "stream_price_spikes": Job(
        sequence.start_spike_alerts, sequence.read_spike_alerts, needs_order=True
    ),
    "stream_dedup_replays": Job(
        sequence.start_replay_filter, sequence.read_first_occurrences, needs_order=True
    ),
    "stream_chart_updates": Job(
        chart_updates.start_chart_updates,
        chart_updates.read_chart_updates,
        (VIEW_REQUESTS, LIVE_TICKS),
    ),
}


def portion(table: Table, data_dir: str, chunk_index: int, in_order: bool) -> pa.Table:
    """Return one third of a table. For ticks, also append the first 200 rows to simulate redelivery."""
    rows = pq.read_table(table.path(data_dir))
    if in_order:
        rows = rows.sort_by("tick_id")
    size = rows.num_rows // 3 + 1
    return pa.concat_tables(
        [
            rows.slice(chunk_index * size, size),
            rows.slice(0, 200 if table is LIVE_TICKS else 0),
        ]
    )


def catch_up(spark, job: Job, input_dir: Path, history_dir: str, output: str) -> None:
    if job.streams == (TICK_MESSAGES,):
        query = job.start(
            spark,
            TICK_MESSAGES.path(str(input_dir)),
            output,
            "earliest",
            AVAILABLE_NOW_TRIGGER,
        )
    else:
        streams = [stream_table(spark, str(input_dir), table) for table in job.streams]
        history_args = (
            [DAILY_PRICES.read(spark, history_dir)] if job.needs_history else []
        )
        query = job.start(*streams, *history_args, output, AVAILABLE_NOW_TRIGGER)
    query.awaitTermination()


@pytest.mark.parametrize("name", JOBS)
def test_restarts_crashes_and_redeliveries_do_not_change_result(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job = JOBS[name]
    input_dir = tmp_path / "inbox"
    output = tmp_path / "output"
    original_commit = StoredTable.commit

    def commit_then_fail(*args, **kwargs):
        if original_commit(*args, **kwargs):
            raise OSError("the job dies after its first table is written")

    for chunk_index in range(3):
        for table in job.streams:
            append_parquet_file(
                input_dir,
                table,
                portion(table, awkward_dir, chunk_index, job.needs_order),
            )
        if chunk_index == 1 and name != "stream_ingest_ticks":
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(StoredTable, "commit", commit_then_fail)
                catch_up(spark, job, input_dir, awkward_dir, str(output))
        catch_up(spark, job, input_dir, awkward_dir, str(output))
        if chunk_index == 0:
            # Simulate a crash after all sink writes, but before Spark commits the micro-batch to the checkpoint.
            for commit_file in (output / "_checkpoint" / "commits").iterdir():
                commit_file.unlink()

    assert_same_table(
        job.read(spark, str(output)), run_sql(load_reference_sql(name), awkward_dir)
    )


@pytest.fixture(scope="module")
def straggling_dir(tmp_path_factory) -> str:
    """Write six tick files. A third of each file duplicates one tick, and the last file adds two pre-1970 ticks."""
    folder = tmp_path_factory.mktemp("straggling")
    for file_no in range(6):
        ticks = [
            tick(n, n * 7 % 400, "AB"[n % 5 == 0], 10.0 + n % 7)
            for n in range(100 * file_no + 1, 100 * file_no + 101)
        ]
        pre_epoch_ticks = (
            [tick(1000, -2e9), tick(1001, -2e9, close=11.0)] if file_no == 5 else []
        )
        append_parquet_file(
            folder, LIVE_TICKS, [*ticks, *[tick(0, 0)] * 50, *pre_epoch_ticks]
        )
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in JOBS.items()
        if job.start.__module__ in (windows.__name__, sequence.__name__)
    ],
)
def test_keeps_late_ticks_and_deduplicates_hot_key_across_micro_batches(
    spark, straggling_dir, tmp_path, name
):
    job = JOBS[name]
    if job.needs_order:
        streams = replay_in_order(
            spark, straggling_dir, LIVE_TICKS, "tick_id", batch_bytes=4000
        )
    else:
        streams = [stream_table(spark, straggling_dir, LIVE_TICKS, batch_bytes=1)]
    for ticks_df in streams:
        query = job.start(ticks_df, str(tmp_path), AVAILABLE_NOW_TRIGGER)
        query.awaitTermination()
    assert query.lastProgress.batchId >= 5 and not query.lastProgress.stateOperators
    assert_same_table(
        job.read(spark, str(tmp_path)),
        run_sql(load_reference_sql(name), straggling_dir),
    )


def test_replay_preserves_order_across_micro_batches(
    spark, many_partitions, awkward_dir, tmp_path
):
    for ticks_df in replay_in_order(
        spark, awkward_dir, LIVE_TICKS, "tick_id", batch_bytes=15_000
    ):
        query = sequence.start_spike_alerts(
            ticks_df, str(tmp_path), AVAILABLE_NOW_TRIGGER
        )
        query.awaitTermination()
    assert query.lastProgress.batchId >= 2
    expected = run_sql(load_reference_sql("stream_price_spikes"), awkward_dir)
    assert_same_table(sequence.read_spike_alerts(spark, str(tmp_path)), expected)
