"""Physical plan tests for predicate pushdown, column pruning and map-side reduction before shuffles."""

import re

import pytest

from tests.building import record, write_price_file
from tests.comparing import physical_plan
from wickline.catalog import all_queries
from wickline.plans.charts import hybrid_series
from wickline.plans.gainers import monthly_top_movers, top_gainers
from wickline.plans.landing import load_landed_ticks
from wickline.plans.requests import requested_chart_series, top_gainers_by_request
from wickline.plans.sectors import sector_leaderboard
from wickline.sources.price_csv import parse_price_lines, read_prices
from wickline.sources.tables import PRICE_LINES

PER_TICKER_QUERIES = [
    "adjustment_events",
    "candlestick_patterns",
    "chart_downsample",
    "crossover_backtest",
    "max_drawdown",
    "moving_average_crossovers",
    "price_spikes",
    "resampled_candles",
    "rolling_volatility",
    "smoothed_momentum",
    "split_adjusted_candles",
    "ticker_attribute_history",
    "trend_swings",
    "volume_surges",
]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_sector_leaderboard_prunes_columns_and_pushes_down_date_filter(
    spark, small_dir
):
    plan = physical_plan(sector_leaderboard(spark, small_dir))
    assert (
        "ReadSchema: struct<trade_ts:timestamp,sector:string,close_price:double,volume:bigint>"
        in plan
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(trade_ts.*LessThan\(trade_ts", plan
    )


def test_top_gainers_pushes_down_date_filter_and_avoids_global_sort(spark, small_dir):
    plan = physical_plan(top_gainers(spark, small_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(trade_ts", plan)
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 1


def test_top_gainers_by_request_pushes_down_date_filter(spark, small_dir):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(trade_ts",
        physical_plan(top_gainers_by_request(spark, small_dir)),
    )


def test_requested_charts_semi_join_before_union_and_avoid_sort_aggregate(
    spark, small_dir
):
    plan_tree = physical_plan(requested_chart_series(spark, small_dir)).partition(
        "\n\n"
    )[0]
    assert (
        plan_tree.partition("Union")[2].count("BroadcastHashJoin LeftSemi") == 2
        and "SortAggregate" not in plan_tree
    )


def test_single_ticker_chart_pushes_down_ticker_filter(spark, small_dir):
    plan = physical_plan(hybrid_series(spark, small_dir, ticker="AAPL"))
    assert (
        re.search(r"PushedFilters: .*EqualTo\(ticker,AAPL\)", plan)
        and count_shuffles(plan) == 1
    )


def test_ranking_applies_partial_window_group_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in physical_plan(
        monthly_top_movers(spark, small_dir)
    )


def test_landed_lines_are_not_shuffled(spark, small_dir):
    assert count_shuffles(physical_plan(load_landed_ticks(spark, small_dir))) == 0


def test_csv_files_are_numbered_without_a_shuffle(spark, tmp_path):
    path = write_price_file(tmp_path / "prices.csv", [record("2024-01-02", "A", 11)])
    assert count_shuffles(physical_plan(read_prices(spark, path))) == 0


def test_filter_on_parsed_fields_does_not_reparse_csv(spark, small_dir):
    valid_df = parse_price_lines(PRICE_LINES.read(spark, small_dir)).filter(
        "reason IS NULL AND close_price > 0"
    )
    assert physical_plan(valid_df).count("from_csv(") == 1


def test_landed_line_validation_is_not_inlined_into_filters(spark, small_dir):
    conditions = re.findall(
        r"^Condition : .*", physical_plan(hybrid_series(spark, small_dir)), re.MULTILINE
    )
    assert conditions and not [
        condition
        for condition in conditions
        if re.search("from_json|seal_|RLIKE", condition)
    ]


@pytest.mark.parametrize("name", PER_TICKER_QUERIES)
def test_per_ticker_query_shuffles_once_to_aggregate_and_once_to_order(
    spark, small_dir, name
):
    plan = physical_plan(all_queries()[name](spark, small_dir))
    assert "partial_max" in plan and count_shuffles(plan) == 2
