"""Subcommands that return the data for the dashboard panels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickline.cli.arguments import (
    CUTOFF_ARG,
    LANDING_ARG,
    PRICES_ARG,
    Command,
    argument,
    day,
)
from wickline.defaults import PREFERRED_TICKER, TOP_COUNT
from wickline.jobs.sector_daily import summarise_stored_sector_days
from wickline.jobs.upkeep import CompactedLanding
from wickline.plans.charts import CHART_PRICES, select_chart_points, merge_series
from wickline.plans.directory import get_default_ticker, find_date_bounds, list_tickers
from wickline.plans.gainers import format_display_table, rank_gainers
from wickline.plans.landing import audit_landing, load_landing, report_live_status
from wickline.sources.landed import OnBadLine
from wickline.sources.price_csv import read_prices


def gainers(
    spark: SparkSession, prices: str, start: date | None, end: date | None, count: int
) -> DataFrame:
    """Show the top gainers over at most 31 days, by default the last week of the price history."""
    return format_display_table(
        rank_gainers(read_prices(spark, prices), start, end, count)
    )


def chart(
    spark: SparkSession,
    prices: str,
    ticker: str | None,
    kind: str,
    cutoff: date,
    **live: str,
) -> DataFrame:
    """Show the chart points for one ticker, combining history before the cutoff with ingested live ticks."""
    history = read_prices(spark, prices)
    selected_ticker = get_default_ticker(history) if ticker is None else ticker
    return select_chart_points(
        merge_series(history, _load_live_ticks(spark, **live), cutoff, selected_ticker),
        kind,
    )


def sectors(
    spark: SparkSession, result: str, start: date | None, end: date | None
) -> DataFrame:
    """Show mean price and total volume per sector over a date range, by default all days."""
    return summarise_stored_sector_days(spark, result, start, end).orderBy("sector")


def tickers(spark: SparkSession, prices: str) -> DataFrame:
    """Show the selectable tickers in order of first appearance."""
    return list_tickers(read_prices(spark, prices)).orderBy("place")


def dates(spark: SparkSession, prices: str) -> DataFrame:
    """Show the bounds of the date pickers."""
    return find_date_bounds(read_prices(spark, prices))


def status(spark: SparkSession, prices: str, **live: str) -> DataFrame:
    """Show whether live rows have been ingested for each ticker, and how many."""
    return report_live_status(
        read_prices(spark, prices), _load_live_ticks(spark, **live)
    ).orderBy("ticker")


def audit(spark: SparkSession, landing: str) -> DataFrame:
    """Show whether each landing file is accepted, or the reason it is rejected."""
    return audit_landing(spark, landing).orderBy("file_name")


def _load_live_ticks(
    spark: SparkSession, landing: str, on_bad_line: OnBadLine, compacted: str | None
) -> DataFrame:
    if compacted:
        return CompactedLanding(spark, landing, compacted).current_ticks()
    return load_landing(spark, landing, on_bad_line)


_DATE_RANGE_ARGS = day("--start", "the first day"), day("--end", "the last day")
_ON_BAD_LINE_ARG = argument(
    "--on-bad-line",
    "what to leave out",
    choices=("skip_file", "skip_line"),
    default="skip_file",
)
_COMPACTED_ARG = argument(
    "--compacted",
    "the store of `compact-new` or `upkeep`; only newer files are then read",
)

COMMANDS = (
    Command(
        "gainers",
        gainers,
        [
            PRICES_ARG,
            *_DATE_RANGE_ARGS,
            argument("--count", "how many", type=int, default=TOP_COUNT),
        ],
    ),
    Command(
        "chart",
        chart,
        [
            PRICES_ARG,
            LANDING_ARG,
            argument(
                "--ticker",
                f"by default {PREFERRED_TICKER} if it is listed, else the first",
            ),
            argument(
                "--kind",
                "the type of chart",
                choices=CHART_PRICES,
                default="candlestick",
            ),
            CUTOFF_ARG,
            _ON_BAD_LINE_ARG,
            _COMPACTED_ARG,
        ],
    ),
    Command(
        "sectors",
        sectors,
        [
            argument("result", "the CSV folder or file of `sector-daily`"),
            *_DATE_RANGE_ARGS,
        ],
    ),
    Command("tickers", tickers, [PRICES_ARG]),
    Command("dates", dates, [PRICES_ARG]),
    Command(
        "status", status, [PRICES_ARG, LANDING_ARG, _ON_BAD_LINE_ARG, _COMPACTED_ARG]
    ),
    Command("audit", audit, [LANDING_ARG]),
)
