"""Tests for batch job output on disk, including reruns, out-of-order runs and failures."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.building import (
    candle_json,
    price,
    make_price_df,
    record,
    tick,
    make_tick_df,
    write_lines,
    write_price_file,
)
from tests.comparing import assert_same_rows, assert_same_table
from wickline.jobs import (
    change_log,
    deliveries,
    handover,
    housekeeping,
    live_path,
    publish,
    sector_daily,
)
from wickline.plans.landing import load_landing
from wickline.sources.landed import LANDING_ORDER
from wickline.sources.price_csv import read_prices
from wickline.sources.tables import DAILY_PRICES, LANDED_LINES
from wickline.storage.files import Files, OwnFolder

SECTOR_CSV = """Date_Only,Sector,Avg_Close_Price,Total_Volume
2024-01-02,,7.0,
2024-01-02,"Food, Drink",5.0,100
2024-01-03,Tech,15.0,300
"""


@pytest.fixture
def price_file(tmp_path) -> str:
    records = [
        record("2024-01-02 22:00:00-05:00", "A", 10),
        record("2024-01-03", "B", 20),
        record("2024-01-03", "C", "N/A"),
        record("2024-01-02", "D", 5, sector='"Food, Drink"'),
        record("2024-01-02", "E", 7, volume="", sector=""),
    ]
    return write_price_file(tmp_path / "prices.csv", records)


def test_sector_daily_job_is_idempotent(spark, price_file, tmp_path):
    for _ in range(2):
        result = sector_daily.run_sector_daily(
            spark, price_file, str(tmp_path / "out"), str(tmp_path / "out.csv")
        )
    assert result.folder_error is None
    assert (tmp_path / "out.csv").read_text() == SECTOR_CSV
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert sorted(part_file.read_text().splitlines()) == sorted(SECTOR_CSV.splitlines())


@pytest.mark.parametrize("folder", ["nowhere://host/result", "{file}/result"])
def test_folder_write_failure_is_reported_and_csv_is_still_exported(
    spark, price_file, tmp_path, caplog, folder
):
    result = sector_daily.run_sector_daily(
        spark, price_file, folder.format(file=price_file), f"{tmp_path}/out.csv"
    )
    assert result.folder_error is not None and "could not write" in caplog.text
    assert (tmp_path / "out.csv").read_text() == SECTOR_CSV


def test_missing_input_does_not_overwrite_existing_output(spark, tmp_path):
    missing_path = str(tmp_path / "missing")
    existing_file = tmp_path / "output" / "part-0"
    write_lines(existing_file, ["earlier result"])
    deliveries.load_price_files(
        spark, missing_path, str(existing_file.parent), str(existing_file.parent)
    )
    housekeeping.compact_landing(spark, missing_path, str(existing_file.parent))
    with pytest.raises(FileNotFoundError):
        sector_daily.run_sector_daily(
            spark, missing_path, str(existing_file.parent), str(existing_file)
        )
    assert existing_file.read_text() == "earlier result\n"
    assert deliveries.load_price_csv(spark, missing_path).collect() == []


def test_missing_sector_result_returns_empty_summary(spark, tmp_path):
    summary = sector_daily.summarise_stored_sector_days(
        spark, str(tmp_path / "missing.csv")
    )
    assert summary.collect() == [] and "total_volume_billion" in summary.columns


def test_rebuild_years_overwrites_only_requested_years(spark, tmp_path):
    def make_history(close, years):
        return make_price_df(
            spark, [price("A", f"{year}-06-01", close_price=close) for year in years]
        )

    sector_daily.rebuild_years(
        make_history(1.0, range(2019, 2025)), str(tmp_path), (2020, 2023)
    )
    sector_daily.rebuild_years(
        make_history(2.0, [2020, 2021, 2023]), str(tmp_path), (2021, 2022)
    )
    stored = sector_daily.read_year_table(spark, str(tmp_path)).select(
        F.year("date_only"), "avg_close_price"
    )
    assert_same_rows(stored, [(2020, 1.0), (2021, 2.0), (2023, 1.0)])


def test_load_partitions_by_year_and_quarantines_raw_rejected_lines(spark, tmp_path):
    # The rejected lines are synthetic.
    rejected = {
        "field_count": "A,1",
        "bad_date": record("soon", "A", 1),
        "no_ticker": record("2024-01-02", "", 1),
    }
    valid = [record("2023-12-31", "A", 1), record("2023-12-31 22:00:00-05:00", "A", 2)]
    input_path = write_price_file(tmp_path / "in.csv", [*valid, *rejected.values()])
    table_path = tmp_path / "prices.parquet"
    quarantine_path = str(tmp_path / "quarantine")
    deliveries.load_price_files(spark, input_path, str(table_path), quarantine_path)
    assert sorted(year.name for year in table_path.glob("trade_year=*")) == [
        "trade_year=2023",
        "trade_year=2024",
    ]
    assert (
        read_prices(spark, str(table_path)).columns
        == DAILY_PRICES.read(spark, str(tmp_path)).columns
    )
    quarantined = deliveries.read_quarantined_lines(spark, quarantine_path).drop(
        "line_id"
    )
    assert_same_rows(
        quarantined, [("in.csv", reason, text) for reason, text in rejected.items()]
    )


def test_price_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    history = make_price_df(
        spark, [price(ticker, "2024-01-02", close_price=1.0) for ticker in "AB"]
    )
    early = write_price_file(
        tmp_path / "early.csv",
        [record("2024-01-02", "A", 2), record("2024-01-02", "C", 2)],
        0,
    )
    late = write_price_file(
        tmp_path / "late.csv",
        [record("2024-01-02", "C", 3), record("2024-01-02", "A", "")],
        60,
    )
    results = []
    for name, files in (("in order", [early, late]), ("mixed", [late, early, late])):
        table = deliveries.MERGED_HISTORY_SPEC.at(spark, str(tmp_path / name))
        for file in files:
            deliveries.initialise_history(history, table)
            deliveries.upsert_price_files(spark, file, table)
        results.append(table.read())
    assert_same_table(*results)
    outcomes = results[0].select("ticker", "close_price", "outcome")
    assert_same_rows(
        outcomes, [("A", None, "replaced"), ("B", 1.0, "kept"), ("C", 3.0, "inserted")]
    )


@pytest.mark.parametrize("layout", [[], ["trade_year"]])
def test_append_closed_days_is_idempotent(spark, tmp_path, layout):
    table_path = str(tmp_path / "prices.parquet")
    stored = make_price_df(
        spark, [price("A", "2024-01-02", close_price=11.0, sector="Tech")]
    )
    stored.withColumns(dict.fromkeys(layout, lit(2024))).write.partitionBy(
        *layout
    ).parquet(table_path)
    candle = {"open_price": 10.0, "high_price": 99.0, "low_price": 1.0, "volume": 5}
    events = enumerate([(2, 12.0), (3, 13.0), (3, 14.0), (4, 500.0), (5, 15.0)])
    ticks = make_tick_df(
        spark,
        [
            tick(i, i, "A", close, trade_date=f"2024-01-0{d}", **candle)
            for i, (d, close) in events
        ],
    )
    for _ in range(2):
        handover.append_closed_days(ticks, table_path)
    history = (
        read_prices(spark, table_path).orderBy("row_id").select("sector", "close_price")
    )
    assert history.collect() == [("Tech", 11.0), ("Tech", 14.0)]


@pytest.mark.parametrize(
    "replay",
    [
        [],
        [(2, 11.0, 100)],
        [(2, 11.0, 100), (3, 12.0, 50)],
        [(2, 11.0, 100), (2, 13.0, 400)],
    ],
)
def test_partial_replay_does_not_change_closed_day(spark, replay):
    events = [(2, 11.0, 100), (2, 15.0, 900), (3, 12.0, 50), *replay]
    prices = {"open_price": 10.0, "low_price": 1.0}
    ticks = [
        tick(
            i,
            i,
            "A",
            close,
            trade_date=f"2024-01-0{day}",
            volume=volume,
            high_price=99.0,
            **prices,
        )
        for i, (day, close, volume) in enumerate(events)
    ]
    closing_ticks = handover.get_closing_ticks(make_tick_df(spark, ticks * 2))
    assert_same_rows(
        closing_ticks.select(F.day("trade_date"), "close_price", "volume"),
        [(2, 15.0, 900)],
    )


def test_republishing_appends_same_messages_in_same_order(spark, tmp_path):
    days = ["2025-01-03", "2025-01-01", "2024-12-31", "2025-01-02"]
    prices = make_price_df(spark, [price("É", trade_day) for trade_day in days])
    folder = str(tmp_path / "messages")
    for _ in range(2):
        publish.run_publish(prices, folder, years=(2025, 2025), per_second=2)
    messages = spark.read.parquet(folder).orderBy("msg_id").collect()
    assert [message.msg_id for message in messages] == list(range(6))
    assert [json.loads(message.payload)["Date"] for message in messages] == sorted(
        days
    )[1:] * 2
    assert [
        (message.msg_ts - messages[0].msg_ts).seconds for message in messages[:3]
    ] == [0, 0, 1]
    with pytest.raises(ValueError, match="per_second"):
        publish.run_publish(prices, folder, per_second=0)


def test_rerunning_live_pipeline_changes_only_landed_row_count(
    spark, small_dir, tmp_path
):
    prices = DAILY_PRICES.read(spark, small_dir)
    folders = (str(tmp_path / "messages"), str(tmp_path / "landing"))
    first_result = live_path.run_live_pipeline(prices, *folders, passes=1)
    expected = first_result.withColumn("landed_rows", 3 * col("landed_rows")).toArrow()
    assert_same_table(live_path.run_live_pipeline(prices, *folders, passes=2), expected)


def test_compaction_writes_one_file_per_month_after_interrupted_run(spark, tmp_path):
    landing_path = tmp_path / "landing"
    table_path = tmp_path / "table"
    for i in range(12):
        write_lines(
            landing_path / f"{i}.json",
            [candle_json(f"2024-0{i % 2 + 1}-05", "A", i)],
            i,
        )
    # Simulate a partial file left by an interrupted run.
    write_lines(table_path / "trade_month=2024-01" / "part-0.parquet", ["half a file"])
    housekeeping.compact_landing(spark, str(landing_path), str(table_path))
    compacted = housekeeping.read_compacted(spark, str(table_path)).select(
        "trade_month", "close_price", "version_count"
    )
    assert_same_rows(compacted, [("2024-01", 10.0, 6), ("2024-02", 11.0, 6)])
    assert len(list(table_path.glob("trade_month=*/*.parquet"))) == 2


def test_purge_logs_before_deleting_and_resumes_without_data_loss(
    spark, awkward_dir, tmp_path, monkeypatch
):
    lines = LANDED_LINES.read(spark, awkward_dir)
    log_path = str(tmp_path / "log")
    landing = housekeeping.RestoredLanding(
        lines, OwnFolder(Files(spark), str(tmp_path / "landing"))
    )
    original_remove = landing.remove

    def remove_one_then_fail(files):
        original_remove(files.limit(1))
        raise OSError("the job is stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(landing, "remove", remove_one_then_fail)
        housekeeping.purge_superseded_files(landing, log_path)
    purge_log = housekeeping.PURGE_LOG_SPEC.at(spark, log_path).read()
    assert purge_log.count() > 1

    retained_lines = lines.join(purge_log, "file_name", "left_anti").select(
        "file_name", "line_id", "written_ts"
    )
    restarted_landing = housekeeping.RestoredLanding(
        landing.lines(), OwnFolder(Files(spark), str(tmp_path / "again"))
    )
    for resumed, folder in ((landing, "landing"), (restarted_landing, "again")):
        housekeeping.purge_superseded_files(resumed, log_path)
        assert_same_table(resumed.lines().drop("line_text"), retained_lines)
        assert (
            len(list((tmp_path / folder).iterdir()))
            == retained_lines.select("file_name").distinct().count()
        )
    assert_same_table(
        *[
            housekeeping.current_lines(df).drop("version_count")
            for df in (lines, landing.lines())
        ]
    )
    assert housekeeping.plan_purge(landing.lines()).filter("purged").isEmpty()


def test_restored_landing_folder_loads_same_ticks_as_archive(
    spark, small_dir, tmp_path
):
    folder = OwnFolder(Files(spark), str(tmp_path / "landing"))
    housekeeping.RestoredLanding(LANDED_LINES.read(spark, small_dir), folder)
    tick_dfs = [
        load_landing(spark, path, "skip_line")
        for path in (folder.path, LANDED_LINES.path(small_dir))
    ]
    assert_same_table(*[df.drop("file_name", *LANDING_ORDER) for df in tick_dfs])


def test_change_log_update_is_idempotent_and_order_independent(spark, tmp_path):
    history = read_prices(
        spark,
        write_price_file(tmp_path / "history.csv", [record("2024-01-02", "A", 1)]),
    )
    early = write_price_file(
        tmp_path / "early.csv",
        [record("2024-01-02", "A", 2), record("2024-01-02", "B", 5)],
        0,
    )
    late = write_price_file(
        tmp_path / "late.csv",
        [record("2024-01-02", "A", 2), record("2024-01-02", "B", 5, "")],
        60,
    )
    for name, files in (("in order", [early, late]), ("mixed", [late, early, late])):
        for file in files:
            change_log.update_change_log(history, file, str(tmp_path / name))
        log = change_log.read_change_log(spark, str(tmp_path / name))
        assert_same_rows(
            log.select(
                "file_name",
                "ticker",
                "kind",
                "changed_fields",
                "old.close_price",
                "old.volume",
                "new.volume",
            ),
            [
                ("early.csv", "A", "restated", ["Close", "Adj_Close"], 1.0, 100, 100),
                ("early.csv", "B", "added", [], None, None, 100),
                ("late.csv", "B", "restated", ["Volume"], 5.0, 100, None),
            ],
        )
