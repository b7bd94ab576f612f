"""Tests for compacting and purging the landing folder of a running ingest job."""

from pathlib import Path

import pytest

from tests.building import (
    at,
    candle_json,
    day,
    append_parquet_file,
    price,
    make_price_df,
)
from tests.comparing import assert_same_rows
from wickline.jobs.housekeeping import record_purge
from wickline.jobs.upkeep import CompactedLanding, run_chart_refresh_loop
from wickline.plans.charts import merge_series
from wickline.plans.landing import load_landing
from wickline.sources.landed import read_landed_lines
from wickline.sources.tables import TICK_MESSAGES
from wickline.storage.table import StoredTable
from wickline.streaming.ingest import read_ingested, start_ingest
from wickline.streaming.runner import AVAILABLE_NOW_TRIGGER


@pytest.fixture
def history(spark):
    return make_price_df(
        spark,
        [
            price("A", "2023-12-29", close_price=9.0),
            price("B", "2023-12-29", close_price=1.0),
        ],
    )


def send_ticks(folder: Path, first_id: int, *ticks: tuple[str, float]) -> str:
    payloads = [
        candle_json(trade_date, "A", close).encode() for trade_date, close in ticks
    ]
    append_parquet_file(
        folder,
        TICK_MESSAGES,
        [
            (msg_id, at(msg_id), payload)
            for msg_id, payload in enumerate(payloads, first_id)
        ],
    )
    return TICK_MESSAGES.path(str(folder))


def test_chart_is_preserved_and_ingest_resumes_after_manual_purge(
    spark, history, tmp_path
):
    landing_dir = tmp_path / "landing"
    compacted = CompactedLanding(spark, str(landing_dir), str(tmp_path / "store"))

    def ingest_ticks(first_id: int, *ticks: tuple[str, float]) -> None:
        source = send_ticks(tmp_path, first_id, *ticks)
        start_ingest(
            spark, source, str(landing_dir), "earliest", AVAILABLE_NOW_TRIGGER
        ).awaitTermination()

    ingest_ticks(0, ("2024-01-02", 11))
    ingest_ticks(1, ("2024-01-02", 12), ("2024-01-03", 13))
    compacted.compact()
    purge_plan_df = record_purge(
        read_landed_lines(spark, str(landing_dir)), f"{tmp_path}/log", grace_seconds=-1
    )
    (superseded,) = purge_plan_df.filter("purged").collect()
    (landing_dir / superseded.file_name).unlink()
    ingest_ticks(3, ("2024-01-03", 14))

    assert (
        read_ingested(spark, str(landing_dir)).count() == 3
        and compacted.newer_files().count() == 1
    )
    for ticks_df in (load_landing(spark, str(landing_dir)), compacted.current_ticks()):
        assert_same_rows(
            merge_series(history, ticks_df, ticker="A").select("close_price"),
            [(9.0,), (12.0,), (14.0,)],
        )
    assert_same_rows(
        compacted.current_ticks().select("close_price", "versions"),
        [(12.0, 2), (14.0, 2)],
    )


@pytest.mark.parametrize("commits_before_the_stop", [1, 2])
def test_restart_completes_interrupted_compaction(
    spark, history, tmp_path, monkeypatch, commits_before_the_stop
):
    output = tmp_path / "out"
    original_commit = StoredTable.commit
    commit_results = []
    refresh_loop = run_chart_refresh_loop(
        history,
        send_ticks(tmp_path, 0, ("2024-01-02", 11), ("someday", 0)),
        str(output),
        "earliest",
    )
    next(refresh_loop)
    assert not list(output.glob("landing/*.json"))

    def commit_then_fail(*args):
        commit_results.append(original_commit(*args))
        if len(commit_results) == commits_before_the_stop:
            raise OSError("the job is stopped")

    send_ticks(tmp_path, 2, ("2024-01-02", 12))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "commit", commit_then_fail)
        next(refresh_loop)
    previous_run_files = list(output.glob("landing/*.json"))

    charts_df = next(
        run_chart_refresh_loop(
            history, send_ticks(tmp_path, 3, ("2023-12-29", 10)), str(output)
        )
    )
    assert_same_rows(
        charts_df.select(
            "ticker", "trade_date", "msg_id", "close_price", "ticker_live_rows"
        ),
        [
            ("A", day("2023-12-29"), 3, 10.0, 4),
            ("A", day("2024-01-02"), 2, 12.0, 4),
            ("B", day("2023-12-29"), None, 1.0, 0),
        ],
    )
    assert list(output.glob("landing/*.json")) == previous_run_files != []
