"""Sector rankings by price and volume, and the tickers that drive them.

Most queries start from daily sector aggregates (one row per day and sector), which are computed from the price
history with a single partial aggregation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    lit,
    rank,
    struct,
    try_divide,
    when,
    year,
)

from wickline.catalog import query
from wickline.defaults import ANALYSIS_YEARS
from wickline.functions.columns import first_matching_label
from wickline.functions.dates import utc_day, within_years
from wickline.functions.labels import in_billions
from wickline.functions.numbers import finite, is_finite, sum_or_zero
from wickline.operators.ordering import with_group_row_number
from wickline.operators.runs import changes, with_run_no
from wickline.sources.tables import DAILY_PRICES
from wickline.storage.scratch import materialize

# Average prices are compared at this precision so that floating-point summation order cannot affect rankings.
COMPARISON_DECIMALS = 6


def sector_day_measures() -> list[Column]:
    """Return aggregate expressions for the average finite close and total volume, each null if it has no inputs."""
    return [
        avg(finite("close_price")).alias("avg_close_price"),
        F.sum("volume").alias("total_volume"),
    ]


def sector_days(prices: DataFrame) -> DataFrame:
    """Compute average close, total volume and row_count per day and sector over all rows, including null keys."""
    grouped = prices.groupBy(utc_day("trade_ts").alias("date_only"), "sector")
    return grouped.agg(*sector_day_measures(), count("*").alias("row_count"))


def get_sector_days_in_years(
    prices: DataFrame, years: tuple[int, int] = ANALYSIS_YEARS
) -> DataFrame:
    """Return daily aggregates for non-null sectors within a range of years."""
    return sector_days(
        prices.filter(within_years("trade_ts", years) & col("sector").isNotNull())
    )


def summarize_sectors(
    daily_stats: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Compute each sector's mean daily average close and total volume from `start` to `end`, inclusive.

    Days are weighted equally, regardless of how many tickers were quoted. An omitted bound defaults to the earliest
    or latest date across all sectors.
    """
    range_start = lit(start) if start else daily_stats.agg(F.min("date_only")).scalar()
    range_end = lit(end) if end else daily_stats.agg(F.max("date_only")).scalar()
    filtered = daily_stats.filter(
        col("date_only").between(range_start, range_end) & col("sector").isNotNull()
    )
    return _sector_totals(filtered).select(
        "sector",
        range_start.alias("range_start"),
        range_end.alias("range_end"),
        "avg_close_price",
        "total_volume",
        in_billions("total_volume").alias("total_volume_billion"),
    )


def count_leading_days(daily_stats: DataFrame) -> DataFrame:
    """Count the days each sector ranked first by average close, volume, and both. Ties count for every tied sector."""
    day_window = Window.partitionBy("date_only")
    price = _rounded_avg_close()
    volume = col("total_volume")
    flagged = daily_stats.withColumns(
        {
            "top_price": price == F.max(price).over(day_window),
            "top_volume": volume == F.max(volume).over(day_window),
        }
    )
    return flagged.groupBy("sector").agg(
        count("*").alias("day_count"),
        count_if("top_price").alias("days_top_price"),
        count_if("top_volume").alias("days_top_volume"),
        count_if(col("top_price") & col("top_volume")).alias("days_top_both"),
    )


def rank_price_and_volume(daily_stats: DataFrame) -> DataFrame:
    """Rank sectors by average price and by volume. A positive rank_gap means high-priced but thinly traded."""
    # Unpartitioned windows are safe here because they sort only one row per sector.
    ranks = {
        "price_rank": rank().over(
            Window.orderBy(_rounded_avg_close().desc_nulls_last())
        ),
        "volume_rank": rank().over(Window.orderBy(desc("total_volume"))),
    }
    return (
        _sector_totals(daily_stats)
        .withColumns(ranks)
        .withColumn("rank_gap", col("volume_rank") - col("price_rank"))
    )


def find_leader_streaks(daily_stats: DataFrame) -> DataFrame:
    """Find streaks of days on which one sector led in 'price' or 'volume'. Ties go to the sector that sorts first."""

    def top_sector(sort_key: Column) -> Column:
        return F.min(when(sort_key.isNotNull(), struct(sort_key, "sector")))["sector"]

    leaders = (
        daily_stats.groupBy("date_only")
        .agg(
            top_sector(-_rounded_avg_close()).alias("price"),
            top_sector(bitwise_not("total_volume")).alias("volume"),
        )
        .unpivot("date_only", ["price", "volume"], "measure", "sector")
        .filter(col("sector").isNotNull())
    )
    measure_window = Window.partitionBy("measure").orderBy("date_only")
    return (
        with_run_no(leaders, measure_window, changes(col("sector"), measure_window))
        .groupBy("measure", "run_no", "sector")
        .agg(
            F.min("date_only").alias("start_date"),
            F.max("date_only").alias("end_date"),
            count("*").alias("day_count"),
        )
        .select("measure", "start_date", "end_date", "sector", "day_count")
    )


def compute_ticker_contributions(
    prices: DataFrame, years: tuple[int, int] = ANALYSIS_YEARS
) -> DataFrame:
    """Compute each ticker's contribution to its sector's mean daily average close and total volume."""
    valid_prices = prices.filter(
        within_years("trade_ts", years)
        & col("sector").isNotNull()
        & is_finite("close_price")
    )
    sector_window = Window.partitionBy("sector")
    # Materialize the weights so Spark knows their size and can decide whether to broadcast them.
    weights = materialize(
        sector_days(valid_prices).select(
            "date_only",
            "sector",
            "row_count",
            count("*").over(sector_window).alias("day_count"),
            F.sum("total_volume").over(sector_window).alias("sector_volume"),
        ),
        "sector-weights",
    )
    contributions = (
        valid_prices.withColumn("date_only", utc_day("trade_ts"))
        .join(weights, ["date_only", "sector"])
        .groupBy("sector", "ticker")
        .agg(
            (F.sum(col("close_price") / col("row_count")) / F.max("day_count")).alias(
                "price_contribution"
            ),
            sum_or_zero("volume").alias("total_volume"),
            try_divide(sum_or_zero("volume"), F.max("sector_volume")).alias(
                "volume_share"
            ),
        )
    )
    sort_order = [
        F.round("price_contribution", COMPARISON_DECIMALS).desc(),
        asc_nulls_last("ticker"),
    ]
    ranked = with_group_row_number(contributions, ["sector"], sort_order, "place")
    return ranked.select(*contributions.columns, col("place").cast("int"))


def roll_up_industries(prices: DataFrame) -> DataFrame:
    """Roll up yearly price and volume to the 'market', 'sector' and 'industry' grains, with each row's volume share."""
    close = finite("close_price")
    ticker_totals = (
        prices.filter(col("trade_ts").isNotNull())
        .groupBy(
            year(utc_day("trade_ts")).alias("trade_year"),
            "sector",
            "industry",
            "ticker",
        )
        .agg(
            count("*").alias("rows"),
            count(close).alias("closes"),
            F.sum(close).alias("close_sum"),
            F.sum("volume").alias("volume"),
        )
    )
    group_cols = ["trade_year", "sector", "industry"]
    grain_conditions = {
        "market": grouping("sector") == 1,
        "sector": grouping("industry") == 1,
    }
    totals = ticker_totals.groupingSets(
        [group_cols[:1], group_cols[:2], group_cols], *group_cols
    ).agg(
        first_matching_label(grain_conditions, otherwise="industry").alias("grain"),
        F.sum("rows").alias("row_count"),
        count_distinct("ticker").alias("ticker_count"),
        try_divide(F.sum("close_sum"), F.sum("closes")).alias("avg_close_price"),
        sum_or_zero("volume").alias("total_volume"),
    )
    market_volume = F.max(when(col("grain") == "market", col("total_volume")))
    return totals.select(
        "trade_year",
        "grain",
        "sector",
        "industry",
        "row_count",
        "ticker_count",
        "avg_close_price",
        "total_volume",
        try_divide(
            "total_volume", market_volume.over(Window.partitionBy("trade_year"))
        ).alias("volume_share"),
    )


def _sector_totals(daily_stats: DataFrame) -> DataFrame:
    return daily_stats.groupBy("sector").agg(
        avg("avg_close_price").alias("avg_close_price"),
        sum_or_zero("total_volume").alias("total_volume"),
    )


def _rounded_avg_close() -> Column:
    return F.round("avg_close_price", COMPARISON_DECIMALS)


@query
def sector_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each sector had the highest average close and the largest volume from 2020 to 2023."""
    return count_leading_days(
        get_sector_days_in_years(DAILY_PRICES.read(spark, data_dir))
    )


@query
def price_vs_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sector's price rank with its volume rank from 2020 to 2023."""
    return rank_price_and_volume(
        get_sector_days_in_years(DAILY_PRICES.read(spark, data_dir))
    )


@query
def sector_leader_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each sector held the lead in price and in volume from 2020 to 2023."""
    return find_leader_streaks(
        get_sector_days_in_years(DAILY_PRICES.read(spark, data_dir))
    )


@query
def sector_price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each sector's average price and volume by ticker from 2020 to 2023."""
    return compute_ticker_contributions(DAILY_PRICES.read(spark, data_dir))


@query
def sector_industry_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly price and volume at the market, sector and industry levels."""
    return roll_up_industries(DAILY_PRICES.read(spark, data_dir))
