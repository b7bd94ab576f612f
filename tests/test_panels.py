"""Tests for dashboard panel options, using datasets small enough to verify by hand."""

import math

import pytest

from tests.building import candle_json, day, price, make_price_df, write_lines
from tests.comparing import assert_same_rows
from wickline.plans.charts import select_chart_points, merge_series
from wickline.plans.directory import get_default_ticker, find_date_bounds, list_tickers
from wickline.plans.gainers import format_display_table, rank_gainers
from wickline.plans.landing import load_landing, report_live_status
from wickline.plans.sectors import sector_days, summarize_sectors


@pytest.fixture
def prices(spark):
    rows = [
        price(
            "UP",
            "2023-12-01",
            open_price=math.nan,
            close_price=9.0,
            volume=2 * 10**9,
            sector="Tech",
        ),
        price(
            "UP",
            "2023-12-29",
            open_price=10.0,
            close_price=15.0,
            volume=None,
            sector="Tech",
        ),
        price(
            "UP",
            "2024-01-01",
            open_price=15.0,
            close_price=None,
            volume=5 * 10**8,
            sector="Tech",
        ),
        price(
            "DOWN",
            "2023-12-29",
            open_price=10.0,
            close_price=9.0,
            volume=1_500_000,
            sector="Tech",
        ),
        price("ZERO", "2023-12-29", open_price=0.0, close_price=6.0),
    ]
    return make_price_df(spark, rows)


@pytest.fixture
def ticks(spark, tmp_path):
    write_lines(
        tmp_path / "b.json",
        [candle_json("2024-01-02", "UP", 20), candle_json("2023-12-29", "UP", 21)],
        0,
    )
    write_lines(
        tmp_path / "a.json",
        [candle_json("2024-01-02", "UP", 22), candle_json("2024-01-02", "NEW", 23)],
        3,
    )
    return load_landing(spark, str(tmp_path))


def test_gainers_use_first_valid_open_and_last_valid_close(prices):
    display_df = format_display_table(
        rank_gainers(prices, day("2023-12-01"), day("2024-01-01"))
    )
    assert display_df.columns == [
        "Ticker",
        "Company_Name",
        "Close Price (End)",
        "% Change",
        "Total Volume",
    ]
    assert display_df.collect() == [
        ("UP", "UP Inc.", 15.0, "+50.00%", "2.50B"),
        ("DOWN", "DOWN Inc.", 9.0, "-10.00%", "1.50M"),
        ("ZERO", "ZERO Inc.", 6.0, None, "0"),
    ]


def test_gainers_reject_range_longer_than_31_days(prices):
    with pytest.raises(ValueError, match="31 days"):
        rank_gainers(prices, day("2023-12-01"), day("2024-01-02"))


def test_reversed_and_empty_ranges_return_no_rows(prices):
    for start, end in (("2024-01-01", "2023-12-01"), ("2030-01-01", "2030-01-02")):
        assert rank_gainers(prices, day(start), day(end)).collect() == []
        assert (
            summarize_sectors(sector_days(prices), day(start), day(end)).collect() == []
        )


def test_sector_summary_averages_daily_means(prices):
    summary_df = summarize_sectors(sector_days(prices), end=day("2023-12-31"))
    assert_same_rows(
        summary_df,
        [("Tech", day("2023-12-01"), day("2023-12-31"), 10.5, 2_001_500_000, 2.0015)],
    )


def test_merge_series_prefers_live_ticks_and_later_files(prices, ticks):
    points = select_chart_points(
        merge_series(prices, ticks, ticker="UP"), "line"
    ).collect()
    assert points == [
        ("UP", day("2023-12-01"), 9.0),
        ("UP", day("2023-12-29"), 21.0),
        ("UP", day("2024-01-02"), 22.0),
    ]


def test_chart_without_landed_files_shows_history_before_cutoff(
    spark, prices, tmp_path
):
    series_df = merge_series(
        prices, load_landing(spark, str(tmp_path / "missing")), cutoff=day("2023-12-29")
    )
    assert select_chart_points(series_df, "candlestick").collect() == [
        ("UP", day("2023-12-01"), None, None, None, 9.0)
    ]
    with pytest.raises(ValueError, match="chart_type"):
        select_chart_points(series_df, "bars")


def test_live_status_distinguishes_no_ticks_from_missing_feed(
    spark, prices, ticks, tmp_path
):
    expected = [("UP", 3, "LIVE"), ("DOWN", 0, "NO_TICKS"), ("ZERO", 0, "NO_TICKS")]
    assert_same_rows(report_live_status(prices, ticks), expected)
    waiting_df = report_live_status(
        prices, load_landing(spark, str(tmp_path / "missing"))
    )
    assert [row.status for row in waiting_df.collect()] == ["WAITING"] * 3


@pytest.mark.parametrize("preferred, expected", [("ZERO", "ZERO"), ("AAPL", "UP")])
def test_default_ticker_uses_preferred_or_falls_back_to_oldest(
    prices, preferred, expected
):
    assert get_default_ticker(prices, preferred) == expected
    assert [
        row.ticker
        for row in list_tickers(prices, preferred).filter("is_default").collect()
    ] == [expected]


def test_default_range_is_clamped_to_start_of_history(prices):
    bounds = find_date_bounds(prices.filter("ticker = 'DOWN'")).first()
    assert bounds == (day("2023-12-29"), day("2023-12-29"), day("2023-12-29"), 1)
