"""Tests for named queries against hand-computed results, covering ties, nulls and exact thresholds."""

import math

import pytest

from tests.building import (
    at,
    candle_json,
    closes,
    day,
    append_parquet_file,
    price,
    make_price_df,
    tick,
)
from tests.comparing import assert_same_rows
from wickline.catalog import all_queries
from wickline.jobs.recovery import recover_messages
from wickline.plans.studies import backtest_crossovers, analyze_forward_returns
from wickline.sources.tables import (
    DAILY_PRICES,
    LIVE_TICKS,
    TICK_MESSAGES,
    VIEW_REQUESTS,
)
from wickline.streaming import ingest
from wickline.streaming.runner import AVAILABLE_NOW_TRIGGER


@pytest.fixture
def run(spark, tmp_path):
    """Run a named query on the given rows. Price and request IDs start at 1, and every request is duplicated."""

    def run_query(name: str, prices=(), ticks=(), requests=()):
        append_parquet_file(
            tmp_path,
            DAILY_PRICES,
            [{"row_id": row_id, **row} for row_id, row in enumerate(prices, 1)],
        )
        append_parquet_file(tmp_path, LIVE_TICKS, list(ticks))
        append_parquet_file(
            tmp_path,
            VIEW_REQUESTS,
            [
                {"request_id": request_id, **row}
                for request_id, row in enumerate(requests, 1)
            ]
            * 2,
        )
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def make_sector_price(
    sector: str | None, trade_date: str, close: float | None, volume: int | None
) -> dict:
    return price("T", trade_date, sector=sector, close_price=close, volume=volume)


def make_range_request(panel: str, start: str | None, end: str) -> dict:
    return {
        "requested_ts": at(0),
        "panel": panel,
        "start_date": start and day(start),
        "end_date": day(end),
    }


def chart(ticker: str | None, chart_type: str = "line", seconds: float = 0) -> dict:
    return {
        "requested_ts": at(seconds),
        "panel": "chart",
        "ticker": ticker,
        "chart_type": chart_type,
    }


SECTOR_ROWS = [
    make_sector_price("A", "2020-01-01", 10.0, 5),
    make_sector_price("A", "2020-01-01", 30.0, 5),
    make_sector_price("B", "2020-01-01", 20.0000001, 3),
    make_sector_price("C", "2020-01-01", math.nan, None),
    make_sector_price(None, "2020-01-01", 99.0, 99),
    make_sector_price("C", "2022-06-01", None, None),
    make_sector_price("A", "2023-12-31", 2.0, 1),
    make_sector_price("B", "2023-12-31", 4.0, 1),
    make_sector_price("D", "2023-12-31", 1.0, 0),
    make_sector_price("C", "2024-01-01", 99.0, 99),
]


def test_leaderboard_counts_tied_leaders_and_ignores_missing_values(run):
    expected = [
        ("A", 2, 1, 2, 1),
        ("B", 2, 2, 1, 1),
        ("C", 2, 0, 0, 0),
        ("D", 1, 0, 0, 0),
    ]
    assert_same_rows(run("sector_leaderboard", SECTOR_ROWS), expected)


def test_price_and_volume_ties_share_rank_and_null_prices_rank_last(run):
    result_df = run(
        "price_vs_liquidity",
        [*SECTOR_ROWS, make_sector_price("E", "2021-01-01", 12.0, 11)],
    )
    expected = [
        ("A", 11.0, 11, 3, 1, -2),
        ("B", 12.00000005, 4, 1, 3, 2),
        ("C", None, 0, 5, 4, -1),
        ("D", 1.0, 0, 4, 4, 0),
    ]
    assert_same_rows(result_df, [*expected, ("E", 12.0, 11, 1, 1, 0)])


def test_spike_threshold_is_inclusive_and_invalid_closes_are_skipped(run):
    prices = (
        closes("A", [100, 110, 0, math.nan, 99, 500])
        + closes("A", [108.8], "2023-01-06")
        + closes("a", [1])
    )
    expected = [
        ("A", day("2023-01-02"), day("2023-01-01"), 100.0, 110.0, 10.0, "spike"),
        ("A", day("2023-01-05"), day("2023-01-02"), 110.0, 99.0, -10.0, "crash"),
    ]
    assert_same_rows(run("price_spikes", prices), expected)


def test_31_day_range_limit_applies_to_gainers_but_not_sectors(run):
    requests = [
        make_range_request("gainers", "2020-01-01", "2020-02-01"),
        make_range_request("gainers", "2020-01-01", "2020-02-02"),
        make_range_request("sectors", "2020-01-01", "2022-06-01"),
        make_range_request("sectors", "2020-01-02", "2020-01-01"),
        make_range_request("gainers", None, "2020-01-01"),
        chart("T"),
    ]
    expected = [
        (1, "gainers", 31, "ok", 5),
        (2, "gainers", 32, "too_long", None),
        (3, "sectors", 882, "ok", 6),
    ]
    expected += [
        (4, "sectors", -1, "empty", 0),
        (5, "gainers", None, "incomplete", None),
    ]
    assert_same_rows(
        run("validate_range_requests", SECTOR_ROWS, requests=requests), expected
    )


GAINER_ROWS = [
    price("B", "2023-01-01", open_price=math.nan, close_price=1.0, volume=999_999),
    price("B", "2023-01-02", open_price=10.0, close_price=15.0, volume=1),
    price("B", "2023-01-03", open_price=20.0),
    price("A", "2023-01-03", open_price=2.0, close_price=3.0),
    price("0", "2023-01-02", open_price=0.0, close_price=5.0, volume=10**9),
]


def test_requested_gainers_break_ties_by_ticker_and_rank_null_changes_last(run):
    prices = [*GAINER_ROWS, price("A", "2023-01-04", open_price=3.0, close_price=99.0)]
    requests = [
        make_range_request("gainers", "2023-01-01", end)
        for end in ("2023-01-03", "2023-01-03", "2023-02-02", "2022-12-31")
    ]
    expected = [
        (1, "A", 2.0, 3.0, 0, 50.0),
        (2, "B", 10.0, 15.0, 10**6, 50.0),
        (3, "0", 0.0, 5.0, 10**9, None),
    ]
    result_df = run("top_gainers_by_request", prices, requests=requests)
    assert_same_rows(result_df.drop("start_date", "end_date", "company_name"), expected)


def test_gainer_labels_switch_units_exactly_at_a_million_and_a_billion(run):
    labels_df = run("top_gainers_display", GAINER_ROWS).select(
        "Ticker", "% Change", "Total Volume"
    )
    assert labels_df.collect() == [
        ("A", "+50.00%", "0"),
        ("B", "+50.00%", "1.00M"),
        ("0", None, "1.00B"),
    ]


def test_requested_sector_summary_averages_daily_means(run):
    requests = [make_range_request("sectors", "2020-01-01", "2023-12-31")] * 2 + [
        make_range_request("sectors", "2024-01-01", "2020-01-01")
    ]
    expected = [
        ("A", 2, 2, 11.0, 11),
        ("B", 2, 2, 12.00000005, 4),
        ("C", 2, 2, None, 0),
        ("D", 2, 1, 1.0, 0),
    ]
    result_df = run("sector_summary_by_request", SECTOR_ROWS, requests=requests)
    assert_same_rows(
        result_df.drop("start_date", "end_date", "total_volume_billion"), expected
    )


def test_requested_chart_replaces_history_rows_with_ticks_and_excludes_live_period_history(
    run,
):
    prices = closes("A", [1, 2, 3], "2023-12-30", open_price=7.0)
    ticks = [
        tick(2, 0, "A", math.inf, trade_date="2023-12-31"),
        tick(1, 9, "A", 5.0, trade_date="2023-12-31"),
        tick(3, 9),
    ]
    result_df = run(
        "requested_chart_series",
        prices,
        ticks,
        [chart("A"), chart("A", "candlestick"), chart("a"), chart(None)],
    )
    expected = [
        ("A", 3, None, [1.0, None, 10.0]),
        ("A", 3, [7.0, None, None], [1.0, None, 10.0]),
        ("a", 0, None, []),
    ]
    assert_same_rows(
        result_df.select("ticker", "point_count", "opens", "closes"), expected
    )


def test_as_of_quote_uses_latest_tick_at_or_before_request_time(run):
    ticks = [
        tick(1, 10, "A", 5.0),
        tick(2, 10, "A", 6.0),
        tick(3, 11, "A", math.nan),
        tick(4, 12, "A", 7.0),
    ]
    requests = [
        chart("A", seconds=9.999999),
        chart("A", seconds=10),
        chart("A", seconds=11.9999),
        chart(None, seconds=99),
    ]
    expected = [
        (1, "A", "history", 2.0, None, None),
        (2, "A", "live", 6.0, 2, 0),
        (3, "A", "live", 6.0, 2, 1999),
    ]
    result_df = run(
        "quote_as_of_request", closes("A", [1, 2, 3], "2023-12-30"), ticks, requests
    )
    assert_same_rows(result_df, [*expected, (4, None, "none", None, None, None)])


def test_stock_split_halves_earlier_prices_and_doubles_earlier_volumes(run):
    pre_split = price(
        "A", "2023-01-01", open_price=90.0, close_price=100.0, adj_close=50.0, volume=10
    )
    post_split = price(
        "A", "2023-01-02", open_price=-1.0, close_price=51.0, adj_close=51.0, volume=30
    )
    result_df = run("split_adjusted_candles", [pre_split, post_split]).select(
        "open_price", "close_price", "adjusted_volume"
    )
    assert_same_rows(result_df, [(45.0, 50.0, 20.0), (None, 51.0, 30.0)])


def test_canonical_ticker_prefers_history_spelling_and_breaks_ties_lexicographically(
    run,
):
    prices = [
        price(ticker, "2023-01-01")
        for ticker in ("AB", "AB", "ab", "x", "X", " ", None)
    ]
    result_df = run(
        "misspelled_tickers", prices, [tick(tick_id, 0, "AB ") for tick_id in range(5)]
    )
    assert_same_rows(
        result_df, [("ab", "AB", 1, 0), ("AB ", "AB", 0, 5), ("x", "X", 1, 0)]
    )


def test_backtest_buys_on_bar_after_crossover_and_applies_transaction_costs(spark):
    result_df = backtest_crossovers(
        make_price_df(spark, closes("A", [10, 10, 20, 40, 30, 60])),
        fast=1,
        slow=2,
        cost=0.1,
    )
    assert_same_rows(result_df, [("A", 4, 2, 2, 30 / 20 * 0.9**2 - 1, 5.0)])


def test_forward_returns_exclude_events_without_later_bar(spark):
    result_df = analyze_forward_returns(
        make_price_df(spark, closes("A", [100, 110, 99, 99, 198])), horizons=[1]
    )
    assert_same_rows(
        result_df,
        [
            (2023, "spike", 1, 1, -0.1, 0.0),
            (2023, "crash", 1, 1, 0.0, 0.0),
            (2023, "ordinary", 1, 1, 1.0, 1.0),
        ],
    )


def test_vwap_counts_replayed_volume_once_at_latest_price(run):
    updates = [(10.0, 100), (20.0, 300), (12.0, 100), (99.0, 400), (15.0, 0)]
    ticks = [
        tick(n, n, "A", close, volume=volume, low_price=10.0, high_price=20.0)
        for n, (close, volume) in enumerate(updates)
    ]
    assert_same_rows(
        run("stream_vwap", ticks=ticks * 2),
        [("A", day("2024-01-02"), 2, 300, 5200.0, 5200 / 300)],
    )


def test_repairable_messages_are_recovered_once_and_others_stay_quarantined(
    spark, tmp_path
):
    # The malformed messages are synthetic test data.
    payloads = [
        candle_json("2024-01-02", "VALID", 11),
        candle_json("2024-01-02", "FIRST", 11, TICKER="LAST").replace(
            "Ticker", "ticker"
        ),
        candle_json("2024-01-02", "QUOTED", "1.1e1", Volume="10.0"),
        candle_json("2024-01-02", "SWAPPED", 11, High=1, Low=99),
        candle_json("2024-01-02", None, 11, TICKER="NULL IS NOT MISSING"),
        candle_json("2024-01-02", "PADDED", " 11"),
        "{",
    ]
    append_parquet_file(
        tmp_path,
        TICK_MESSAGES,
        [(msg_id, at(0), text.encode()) for msg_id, text in enumerate(payloads)],
    )
    source = TICK_MESSAGES.path(str(tmp_path))
    output = str(tmp_path / "out")
    ingest.start_validation(
        spark, source, output, "earliest", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    for _ in range(2):
        recover_messages(spark, output)
    accepted_df = ingest.read_accepted(spark, output).select(
        "ticker", "high_price", "close_price"
    )
    assert_same_rows(
        accepted_df,
        [(ticker, 99.0, 11.0) for ticker in ("VALID", "LAST", "QUOTED", "SWAPPED")],
    )
    assert_same_rows(
        ingest.read_quarantine(spark, output).select("payload"),
        [(text,) for text in payloads[4:]],
    )
