"""Tests for streams with processing-time triggers, late starts or bounded state."""

import os
import time
from collections.abc import Callable
from pathlib import Path

from pyspark.sql.streaming import StreamingQuery

from tests.building import (
    at,
    candle_json,
    append_parquet_file,
    price,
    make_price_df,
    tick,
)
from tests.comparing import assert_same_rows
from wickline.jobs.housekeeping import current_lines
from wickline.plans.landing import load_landing
from wickline.sources.landed import read_landed_lines
from wickline.sources.replay import stream_table
from wickline.sources.tables import DAILY_PRICES, LIVE_TICKS, TICK_MESSAGES
from wickline.storage.scratch import get_scratch_root
from wickline.streaming import ingest, sector_upserts, sequence, serving, windows
from wickline.streaming.runner import AVAILABLE_NOW_TRIGGER


def wait_for(query: StreamingQuery, condition: Callable[[], bool]) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert not query.awaitTermination(0.2) and time.monotonic() < deadline


def make_message(msg_id: int, text: str) -> tuple:
    return msg_id, at(msg_id), text.encode()


def test_ingest_from_latest_skips_backlog_and_resumes_without_data_loss(
    spark, tmp_path
):
    source = TICK_MESSAGES.path(str(tmp_path))
    landing = str(tmp_path / "landing")
    for msg_id, ticker in enumerate(["BEFORE", "WHILE STOPPED", "LATER"]):
        append_parquet_file(
            tmp_path,
            TICK_MESSAGES,
            [make_message(msg_id, candle_json("2024-01-02", ticker, 11))],
        )
        time.sleep(0.05)
        ingest.start_ingest(
            spark, source, landing, "latest", AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    assert_same_rows(
        ingest.read_ingested(spark, landing).select("ticker"),
        [("WHILE STOPPED",), ("LATER",)],
    )

    # Simulate an orphan file from a failed task, never committed by a micro-batch.
    (tmp_path / "landing" / "part-stray.json").write_text(
        candle_json("2024-01-02", "STRAY", 11)
    )
    assert_same_rows(
        load_landing(spark, landing).select("ticker"), [("WHILE STOPPED",), ("LATER",)]
    )


def test_latest_message_wins_regardless_of_file_mtime(spark, tmp_path):
    for msg_id, close in enumerate([11, 12]):
        append_parquet_file(
            tmp_path,
            TICK_MESSAGES,
            [make_message(msg_id, candle_json("2024-01-02", "A", close))],
        )
    source = TICK_MESSAGES.path(str(tmp_path))
    landing = tmp_path / "landing"
    ingest.start_ingest(
        spark, source, str(landing), "earliest", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    _, latest_message_file = sorted(landing.glob("*.json"), key=Path.read_text)
    os.utime(latest_message_file, (0, 0))
    # The sink's metadata log also records mtimes, so delete it to make Spark read the modified one.
    for log_file in (landing / "_spark_metadata").iterdir():
        log_file.unlink()
    (landing / "_spark_metadata").rmdir()
    assert (
        current_lines(read_landed_lines(spark, str(landing)), "close_price")
        .first()
        .close_price
        == 12
    )


def test_validation_writes_typed_ticks_and_quarantines_raw_invalid_payloads(
    spark, tmp_path
):
    # The malformed payload is synthetic test data.
    malformed = b'{"Ticker": "\xff'
    append_parquet_file(
        tmp_path,
        TICK_MESSAGES,
        [make_message(1, candle_json("2024-01-02", "A", 11)), (2, at(2), malformed)],
    )
    source = TICK_MESSAGES.path(str(tmp_path))
    output = str(tmp_path / "out")
    ingest.start_validation(
        spark, source, output, "earliest", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    accepted, quarantined = (
        table.read().collect() for table in ingest.get_validation_tables(spark, output)
    )
    assert [(row.msg_id, row.trade_date.year, row.close_price) for row in accepted] == [
        (1, 2024, 11.0)
    ]
    assert [(row.msg_id, row.reason, row.payload) for row in quarantined] == [
        (2, "not_json", malformed)
    ]


def test_served_series_refreshes_while_stream_is_running(spark, tmp_path):
    history_df = make_price_df(spark, [price("A", "2023-12-29", close_price=9.0)])
    output = str(tmp_path / "out")

    def read_served_closes() -> list[float]:
        return sorted(
            row.close_price for row in serving.read_series(spark, output).collect()
        )

    query = serving.start_series_refresh(
        stream_table(spark, str(tmp_path), LIVE_TICKS), history_df, output
    )
    try:
        assert read_served_closes() == [9.0]
        append_parquet_file(
            tmp_path, LIVE_TICKS, [tick(1, 0, "A", 10.0), tick(2, 1, "A", 11.0)]
        )
        wait_for(query, lambda: read_served_closes() == [9.0, 11.0])
    finally:
        query.stop()


def test_reports_out_of_order_ticks_but_not_redeliveries(spark, tmp_path):
    output = str(tmp_path / "out")
    for ticks in (
        [tick(1, 0), tick(3, 2)],
        [tick(2, 1, close=20.0), tick(1, 0), tick(4, 3, close=5.0)],
    ):
        append_parquet_file(tmp_path, LIVE_TICKS, ticks)
        stream_df = stream_table(spark, str(tmp_path), LIVE_TICKS)
        sequence.start_spike_alerts(
            stream_df, output, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    assert_same_rows(
        sequence.read_out_of_order_ticks(spark, output), [(2, "A", at(1), 20.0, 3)]
    )
    assert_same_rows(
        sequence.read_spike_alerts(spark, output).select("tick_id", "prev_tick_id"),
        [(4, 3)],
    )


def test_streams_partitioned_price_history(spark, tmp_path):
    rows = [
        price("A", "2024-01-02", sector="Tech", close_price=4.0),
        price("B", "2024-01-02", close_price=6.0),
    ]
    writer = (
        make_price_df(spark, rows)
        .selectExpr("*", "2024 AS trade_year")
        .write.partitionBy("trade_year", "sector")
    )
    writer.parquet(DAILY_PRICES.path(str(tmp_path)))
    result = sector_upserts.stream_sector_daily_upsert(spark, str(tmp_path))
    assert_same_rows(
        result.select("sector", "avg_close_price"), [("Tech", 4.0), (None, 6.0)]
    )


def test_constant_prices_have_zero_volatility_regardless_of_batching(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        LIVE_TICKS,
        [tick(i, 0, f"T{i % 30}", 0.1 + i % 30) for i in range(900)],
    )
    assert {
        row.price_stddev
        for row in windows.stream_sliding_volatility(spark, str(tmp_path)).collect()
    } == {0.0}


def test_streams_leave_session_config_and_scratch_dir_unchanged(spark, tmp_path):
    scratch_dir = Path(get_scratch_root(spark).removeprefix("file:"))
    before = spark.conf.getAll, set(scratch_dir.iterdir())
    append_parquet_file(
        tmp_path, LIVE_TICKS, [tick(1, 0, "A", 10.0), tick(2, 1, "A", 20.0)]
    )
    for start_query in (sequence.start_spike_alerts, windows.start_most_active):
        ticks_df = stream_table(spark, str(tmp_path), LIVE_TICKS)
        start_query(
            ticks_df, str(tmp_path / start_query.__name__), AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    assert (spark.conf.getAll, set(scratch_dir.iterdir())) == before
