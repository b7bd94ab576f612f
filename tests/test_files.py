"""Tests for reading CSV and JSON Lines files from disk. The malformed lines are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.building import (
    candle_json,
    day,
    record,
    settings,
    write_lines,
    write_price_file,
)
from tests.comparing import assert_same_rows, assert_same_table, run_sql
from wickline.catalog import load_reference_sql
from wickline.plans.landing import audit_landing, load_landing
from wickline.sources.landed import LANDING_ORDER, read_landed_lines
from wickline.sources.price_csv import HEADER, read_prices
from wickline.sources.tables import DAILY_PRICES, LANDED_LINES

VALID_LINE = candle_json("2024-01-02", "A", 11)


@pytest.fixture
def landing(tmp_path) -> str:
    files = {
        "good a+b %20.json": [
            VALID_LINE,
            "",
            "{}",
            candle_json("someday", "B", 12, Volume=10.0),
        ],
        "cut.json": [VALID_LINE, VALID_LINE[:20]],
        "empty.json": [],
        "undated.json": ["{}"],
        "half.json.tmp": [VALID_LINE],
    }
    for name, lines in files.items():
        write_lines(tmp_path / "landing" / name, lines)
    return str(tmp_path / "landing")


def test_audit_reports_status_for_every_landed_file(spark, landing):
    expected = [
        ("good a+b %20.json", 3, 0, 2, "accepted", 0),
        ("cut.json", 2, 1, 1, "corrupt", 1),
        ("empty.json", 0, 0, 0, "empty", 0),
        ("undated.json", 1, 0, 0, "no_date", 0),
        ("half.json.tmp", 1, 0, 1, "ignored", 0),
    ]
    assert_same_rows(audit_landing(spark, landing), expected)


def test_invalid_file_is_skipped_and_invalid_date_is_null(spark, landing):
    ticks = load_landing(spark, landing).select("ticker", "trade_date", "volume")
    assert_same_rows(
        ticks, [("A", day("2024-01-02"), 100), (None, None, None), ("B", None, 10)]
    )


def test_skip_line_mode_keeps_valid_lines_of_corrupt_file(spark, landing):
    assert (
        load_landing(spark, landing, "skip_line")
        .where("file_name = 'cut.json'")
        .count()
        == 1
    )
    with pytest.raises(ValueError, match="on_bad_line"):
        load_landing(spark, landing, "fail")


def test_missing_and_empty_folders_return_empty_df_with_same_schema(
    spark, landing, tmp_path
):
    (tmp_path / "empty").mkdir()
    for folder in ("empty", "missing"):
        assert_same_table(
            load_landing(spark, str(tmp_path / folder)),
            load_landing(spark, landing).limit(0),
        )
        assert_same_table(
            read_prices(spark, str(tmp_path / folder)),
            DAILY_PRICES.read(spark, str(tmp_path)),
        )


@pytest.mark.parametrize("cap", [{}, {"spark.sql.files.maxPartitionNum": "2"}])
def test_line_ids_increase_across_file_splits_in_mtime_order(spark, tmp_path, cap):
    lines = [str(i) if i % 9 == 0 else "" for i in range(9000)]
    for name, start, stop in (("c", 0, 6000), ("b", 6000, 6010), ("a", 6010, 9000)):
        write_lines(tmp_path / f"{name}.json", lines[start:stop], seconds=start)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
            **cap,
        },
    ):
        rows = read_landed_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [row.line_text for row in rows] == lines
    assert len({row.line_id for row in rows}) == len(lines)


def test_landed_files_and_archive_produce_same_ticks(spark, medium_dir, tmp_path):
    archive = (
        pq.read_table(LANDED_LINES.path(medium_dir)).to_pandas().sort_values("line_id")
    )
    for name, lines in archive.groupby("file_name"):
        write_lines(tmp_path / name, lines.line_text.dropna().tolist())
    expected = run_sql(
        load_reference_sql("load_landed_ticks"), medium_dir
    ).drop_columns("line_id")
    assert_same_table(load_landing(spark, str(tmp_path)).drop(*LANDING_ORDER), expected)
    assert_same_table(
        audit_landing(spark, str(tmp_path)),
        run_sql(load_reference_sql("landed_file_audit"), medium_dir),
    )


def test_read_prices_handles_quotes_bom_and_crlf(spark, tmp_path):
    lines = [
        HEADER,
        '2024-03-01,A,"The ""Best"", Inc.", Tech ,,1,2,0.5,N/A,1.5,10.0',
        "",
        HEADER,
    ]
    (tmp_path / "prices.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    prices = read_prices(spark, str(tmp_path / "prices.csv")).drop("row_id", "trade_ts")
    assert prices.collect() == [
        ("A", 'The "Best", Inc.', " Tech ", None, 1.0, 2.0, 0.5, None, 1.5, 10)
    ]


def test_later_records_get_higher_row_ids(spark, tmp_path):
    write_price_file(
        tmp_path / "z.csv",
        [record("2024-01-02", "A", 1), record("2024-01-02", "A", 2)],
        seconds=0,
    )
    write_price_file(tmp_path / "a.csv", [record("2024-01-02", "A", 3)], seconds=9)
    assert [
        row.close_price
        for row in read_prices(spark, str(tmp_path)).orderBy("row_id").collect()
    ] == [1, 2, 3]
