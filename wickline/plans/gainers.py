"""Top gainers and losers over a period, measured from the first open to the last close."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    lead,
    row_number,
    trunc,
    when,
)

from wickline.catalog import query
from wickline.defaults import DEFAULT_GAINER_SPAN_DAYS, MAX_GAINER_SPAN_DAYS, TOP_COUNT
from wickline.functions.dates import utc_day, within_days
from wickline.functions.labels import change_label, volume_label
from wickline.functions.numbers import (
    finite,
    floor_divide,
    is_positive,
    percent_change,
    sum_or_zero,
)
from wickline.operators.bars import with_trade_date
from wickline.operators.latest import first_non_null, last_non_null
from wickline.operators.ordering import with_group_row_number, top_per_group
from wickline.sources.tables import DAILY_PRICES

SHARE_KEY = ("ticker", "company_name")
MOVE_COLUMNS = (*SHARE_KEY, "open_start", "close_end", "total_volume", "pct_change")

# Maps column names to their headings in the dashboard table.
DISPLAY_HEADINGS = {
    "ticker": "Ticker",
    "company_name": "Company_Name",
    "close_end": "Close Price (End)",
    "change_label": "% Change",
    "volume_label": "Total Volume",
}

QUINTILES = 5


def filter_valid_share_rows(prices: DataFrame) -> DataFrame:
    """Keep price rows with a trade date, ticker and company name. A renamed share is treated as two shares."""
    return with_trade_date(prices.filter(col("company_name").isNotNull()))


def compute_period_moves(prices: DataFrame, *period_cols: Column) -> DataFrame:
    """Compute first open, last close, total volume and percent change per share and optional `period_cols`."""
    return (
        filter_valid_share_rows(prices)
        .groupBy(*SHARE_KEY, *period_cols)
        .agg(
            first_non_null(finite("open_price"), "trade_date", "row_id").alias(
                "open_start"
            ),
            last_non_null(finite("close_price"), "trade_date", "row_id").alias(
                "close_end"
            ),
            sum_or_zero("volume").alias("total_volume"),
        )
        .withColumn("pct_change", percent_change("open_start", "close_end"))
    )


def gainer_sort_order() -> list[Column | str]:
    """Return the sort keys for ranking gainers: percent change descending with nulls last, then the share key."""
    return [desc_nulls_last("pct_change"), *SHARE_KEY]


def rank_gainers(
    prices: DataFrame,
    start: date | None = None,
    end: date | None = None,
    top_n: int = TOP_COUNT,
) -> DataFrame:
    """Rank the top gainers from `start` to `end` inclusive and add display labels.

    `end` defaults to the latest trade date and `start` to a week before `end`. Ranges longer than a month raise
    ValueError. The end date is resolved eagerly so that the date filter can be pushed down to the scan.
    """
    end = (
        end
        or prices.agg(utc_day(F.max("trade_ts"))).first()[0]
        or start
        or date.today()
    )
    start = start or end - timedelta(days=DEFAULT_GAINER_SPAN_DAYS)
    if (end - start).days > MAX_GAINER_SPAN_DAYS:
        raise ValueError(
            f"{end} is more than {MAX_GAINER_SPAN_DAYS} days after {start}; choose a shorter range"
        )

    moves = compute_period_moves(prices.filter(within_days("trade_ts", start, end)))
    top_moves = moves.orderBy(*gainer_sort_order()).limit(top_n)
    return top_moves.select(
        row_number().over(Window.orderBy(*gainer_sort_order())).alias("place"),
        *MOVE_COLUMNS,
        change_label("pct_change").alias("change_label"),
        volume_label("total_volume").alias("volume_label"),
    )


def format_display_table(gainers: DataFrame) -> DataFrame:
    """Sort gainers by rank and select the display columns under their dashboard headings."""
    return gainers.orderBy("place").select(
        *[col(name).alias(heading) for name, heading in DISPLAY_HEADINGS.items()]
    )


def rank_monthly_movers(prices: DataFrame, top_n: int = TOP_COUNT) -> DataFrame:
    """Rank the top movers per calendar month and side ('gainer' or 'loser')."""
    moves = compute_period_moves(prices, _month_start()).filter(col("pct_change") != 0)
    moves_with_side = moves.withColumn(
        "side", when(col("pct_change") > 0, "gainer").otherwise("loser")
    )
    ranked = top_per_group(
        moves_with_side,
        ["month_start", "side"],
        [F.abs("pct_change").desc(), *SHARE_KEY],
        top_n,
    )
    return ranked.select("month_start", "side", "place", *MOVE_COLUMNS)


def compare_with_next_month(prices: DataFrame) -> DataFrame:
    """Bucket each month's returns into quintiles (1 is highest) and compute each quintile's mean next-month return."""
    month_window = Window.partitionBy("ticker").orderBy("month_start")

    def close_at_month_offset(offset: int) -> Column:
        is_target_month = lead("month_start", offset).over(month_window) == add_months(
            "month_start", offset
        )
        return when(is_target_month, lead("close", offset).over(month_window))

    returns = (
        with_trade_date(prices.filter(is_positive("adj_close")))
        .groupBy("ticker", _month_start())
        .agg(last_non_null("adj_close", "trade_date", "row_id").alias("close"))
        .select(
            "ticker",
            "month_start",
            (col("close") / close_at_month_offset(-1) - 1).alias("month_return"),
            (close_at_month_offset(1) / col("close") - 1).alias("next_return"),
        )
        .filter(col("month_return").isNotNull())
    )
    ranked = with_group_row_number(
        returns, ["month_start"], [desc("month_return"), "ticker"], "place"
    )
    quintile = floor_divide(QUINTILES * (col("place") - 1), col("group_size")) + 1
    return ranked.groupBy("month_start", quintile.cast("int").alias("quintile")).agg(
        count("*").alias("ticker_count"),
        avg("month_return").alias("mean_return"),
        count("next_return").alias("next_count"),
        avg("next_return").alias("mean_next_return"),
    )


def _month_start() -> Column:
    return trunc("trade_date", "month").alias("month_start")


@query
def top_gainers(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the top ten gainers for a date range, defaulting to the last week of the price history."""
    return rank_gainers(DAILY_PRICES.read(spark, data_dir), start, end)


@query
def top_gainers_display(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the top gainers with dashboard headings and formatted change and volume."""
    return format_display_table(top_gainers(spark, data_dir, start, end))


@query
def monthly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each calendar month."""
    return rank_monthly_movers(DAILY_PRICES.read(spark, data_dir))


@query
def gainer_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each month's gainers continue to gain in the following month."""
    return compare_with_next_month(DAILY_PRICES.read(spark, data_dir))
