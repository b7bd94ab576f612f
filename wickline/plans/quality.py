"""Data quality checks for the price history: defects, gaps, adjustments and reconciliation with the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count_if,
    lit,
    struct,
    trim,
    try_divide,
    upper,
    when,
    year,
)

from wickline.catalog import query
from wickline.defaults import LIVE_YEARS, SPLIT_RATIOS
from wickline.functions.candles import (
    CANDLE_COLUMNS,
    any_price_matches,
    finite_candle_columns,
    is_inconsistent_candle,
)
from wickline.functions.columns import first_matching_label, is_unnamed
from wickline.functions.dates import year_range_bounds, utc_day, within_years
from wickline.functions.numbers import finite, is_positive, sum_or_zero
from wickline.operators.bars import (
    BAR_KEY,
    close_bars,
    daily_bars,
    with_trade_date,
    market_days,
    previous,
    ticks_to_candles,
)
from wickline.operators.latest import latest_per_key
from wickline.sources.tables import DAILY_PRICES, LIVE_TICKS
from wickline.storage.scratch import materialize

# Day-over-day ratios of adj_close/close within these bounds are treated as rounding noise.
NOISE_RATIOS = (0.998, 1.002)


def count_defects(prices: DataFrame) -> DataFrame:
    """Count rows with each type of defect per year and sector. A row can have multiple defects."""
    has_missing_price = any_price_matches(lambda price: finite(price).isNull())
    row_flags = {
        "row_count": lit(True),
        "no_ticker": is_unnamed("ticker"),
        "missing_price": has_missing_price,
        "nonpositive_price": any_price_matches(lambda price: finite(price) <= 0),
        "bad_candle": ~has_missing_price & is_inconsistent_candle(),
        "bad_volume": col("volume").isNull() | (col("volume") < 0),
        "superseded": col("ticker").isNotNull() & col("trade_ts").isNotNull(),
    }
    flagged_rows = prices.select(
        utc_day("trade_ts").alias("trade_date"),
        "sector",
        *[flag.cast("int").alias(name) for name, flag in row_flags.items()],
    )
    # Every row with a ticker and date is flagged as superseded, so subtract one for the latest row per key.
    latest_rows = daily_bars(prices, ["sector"]).select(
        "trade_date", "sector", lit(-1).alias("superseded")
    )
    return (
        flagged_rows.unionByName(latest_rows, allowMissingColumns=True)
        .groupBy(year("trade_date").alias("trade_year"), "sector")
        .agg(*[sum_or_zero(name).alias(name) for name in row_flags])
    )


def find_gaps(prices: DataFrame) -> DataFrame:
    """Find runs of missing trading days between each ticker's first and last trade date."""
    calendar = broadcast(market_days(prices))
    gaps = (
        with_trade_date(prices)
        .select(*BAR_KEY)
        .distinct()
        .join(calendar, "trade_date")
        .select(
            "ticker",
            (previous("day_no") + 1).alias("first_no"),
            (col("day_no") - 1).alias("last_no"),
        )
        .withColumn(
            "missing_days", (col("last_no") - col("first_no") + 1).cast("bigint")
        )
        .filter(col("missing_days") > 0)
    )
    return (
        gaps.join(calendar.toDF("gap_start", "first_no"), "first_no")
        .join(calendar.toDF("gap_end", "last_no"), "last_no")
        .select("ticker", "gap_start", "gap_end", "missing_days")
    )


def infer_adjustments(prices: DataFrame) -> DataFrame:
    """Infer corporate actions from day-over-day changes in the adjustment factor (adj_close / close_price)."""
    factor = col("adj_close") / col("close_price")
    ratio = col("factor_ratio")
    action_rules = {
        "split": ratio > SPLIT_RATIOS[1],
        "reverse_split": ratio < SPLIT_RATIOS[0],
        "dividend": ratio > 1,
    }
    return (
        close_bars(prices.filter(is_positive("adj_close")), "adj_close")
        .select(
            *BAR_KEY,
            previous("trade_date").alias("prev_date"),
            try_divide(factor, previous(factor)).alias("factor_ratio"),
        )
        .filter(~ratio.between(*NOISE_RATIOS))
        .withColumn("kind", first_matching_label(action_rules, otherwise="other"))
    )


def reconcile(
    ticks: DataFrame, prices: DataFrame, years: tuple[int, int] = LIVE_YEARS
) -> DataFrame:
    """Return ticker-days that exist only in the feed or only in the history, or whose latest versions differ."""
    candle = struct(*finite_candle_columns())
    live_versions = ticks_to_candles(ticks).filter(
        col("trade_date").between(*year_range_bounds(years))
    )
    live = latest_per_key(live_versions, BAR_KEY, ["tick_id"]).select(
        *BAR_KEY, candle.alias("live")
    )
    history_bars = daily_bars(
        prices.filter(within_years("trade_ts", years)), CANDLE_COLUMNS
    )
    history = history_bars.select(*BAR_KEY, candle.alias("history"))

    differing_fields = concat_ws(
        ",",
        *[
            when(
                ~col("live")[name].eqNullSafe(col("history")[name]),
                name.removesuffix("_price"),
            )
            for name in CANDLE_COLUMNS
        ],
    )
    mismatch_rules = {
        "live_only": col("history").isNull(),
        "history_only": col("live").isNull(),
        "differs": differing_fields != "",
    }
    return (
        live.join(history, list(BAR_KEY), "full")
        .withColumn("status", first_matching_label(mismatch_rules))
        .filter(col("status").isNotNull())
        .select(
            *BAR_KEY,
            "status",
            when(col("status") == "differs", differing_fields).alias(
                "differing_fields"
            ),
            col("live.close_price").alias("live_close"),
            col("history.close_price").alias("history_close"),
        )
    )


def find_misspelled_tickers(prices: DataFrame, ticks: DataFrame) -> DataFrame:
    """Find tickers that differ from their canonical spelling only in case or padding, with their row counts.

    All analyses match tickers exactly, so these rows are missing from the canonical ticker's chart. The canonical
    spelling is the one with the most history rows, with ties broken by live row count and then by sort order.
    """
    rows = prices.select("ticker", lit(False).alias("is_live")).union(
        ticks.select("ticker", lit(True))
    )
    spellings = (
        rows.filter(~is_unnamed("ticker"))
        .groupBy("ticker")
        .agg(
            count_if(~col("is_live")).alias("history_rows"),
            count_if("is_live").alias("live_rows"),
        )
        .withColumn("symbol", upper(trim("ticker")))
    )
    spellings = materialize(spellings, "spellings")
    canonical_ticker = F.min(struct(-col("history_rows"), -col("live_rows"), "ticker"))[
        "ticker"
    ]
    return (
        spellings.join(
            spellings.groupBy("symbol").agg(canonical_ticker.alias("usual_ticker")),
            "symbol",
        )
        .filter(col("ticker") != col("usual_ticker"))
        .select("ticker", "usual_ticker", "history_rows", "live_rows")
    )


@query
def price_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality defects in the price history by year and sector."""
    return count_defects(DAILY_PRICES.read(spark, data_dir))


@query
def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's history, such as trading halts and missing rows."""
    return find_gaps(DAILY_PRICES.read(spark, data_dir))


@query
def adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer splits and dividends from the adjusted close so that they are not mistaken for price crashes."""
    return infer_adjustments(DAILY_PRICES.read(spark, data_dir))


@query
def reconcile_live_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker-days where the latest live tick does not match the price history."""
    return reconcile(
        LIVE_TICKS.read(spark, data_dir), DAILY_PRICES.read(spark, data_dir)
    )


@query
def misspelled_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers whose padding or casing excludes their rows from the canonical ticker's chart."""
    return find_misspelled_tickers(
        DAILY_PRICES.read(spark, data_dir), LIVE_TICKS.read(spark, data_dir)
    )
