"""Segment market history into persistent calm and turbulent regimes.

Bars are first aggregated to one row per calendar day, so only that small series is sorted in a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    first,
    last,
    lit,
    log,
    max_by,
    stddev_pop,
    try_divide,
    when,
)

from wickline.catalog import query
from wickline.functions.numbers import clamp
from wickline.operators.bars import daily_returns
from wickline.operators.runs import changes, cumulative_window, with_run_no
from wickline.sources.tables import DAILY_PRICES

# Returns are clamped to this magnitude so that a single bad price cannot make a day turbulent.
_MAX_RETURN = 0.15

# Minimum gap in raw stress between turbulent and calm days, in within-cluster standard deviations.
# Splitting smoothed noise into two clusters gives about 0.5.
_MIN_REGIME_SEPARATION = 1.0


def measure_stress(prices: DataFrame) -> DataFrame:
    """Compute each day's mean return, plus its absolute returns and volumes relative to each ticker's average.

    Tickers are averaged by sector first, so a day only scores high if the stress spans sectors.
    """
    by_ticker = Window.partitionBy("ticker")
    bars = daily_returns(prices, "sector", "volume").withColumns(
        {
            "change": clamp(col("daily_return"), -_MAX_RETURN, _MAX_RETURN),
            "log_volume": log("volume"),
        }
    )
    normalised = bars.withColumns(
        {
            "move": try_divide(F.abs("change"), avg(F.abs("change")).over(by_ticker)),
            "log_volume": col("log_volume") - avg("log_volume").over(by_ticker),
        }
    )
    return (
        normalised.groupBy("trade_date", "sector")
        .agg(*[avg(name).alias(name) for name in ("change", "move", "log_volume")])
        .groupBy("trade_date")
        .agg(
            avg("change").alias("mean_return"),
            coalesce(avg("move"), lit(1.0)).alias("move_ratio"),
            coalesce(exp(avg("log_volume")), lit(1.0)).alias("volume_ratio"),
        )
    )


def find_regimes(
    prices: DataFrame, smoothing_days: int = 9, min_days: int = 10
) -> DataFrame:
    """Label each market day with its stress, `regime` ('calm' or 'turbulent'), regime number and regime date range.

    The stress threshold is learned from the data. Runs shorter than `min_days` are merged into the surrounding
    regime. Smoothing uses a centred window, so the result has look-ahead bias and is not a trading signal.
    """
    centred_window = _date_window().rowsBetween(
        -(smoothing_days // 2), smoothing_days // 2
    )
    smoothed = {
        "moves": avg("move_ratio").over(centred_window),
        "volumes": avg("volume_ratio").over(centred_window),
    }
    stress = (_z_score("moves") + _z_score("volumes")) / 2
    daily_stress = (
        measure_stress(prices).withColumns(smoothed).withColumn("stress", stress)
    )
    regimes = _with_smoothed_regime(_with_raw_regime(daily_stress), min_days)

    by_regime = Window.partitionBy("regime_no")
    return with_run_no(
        regimes, _date_window(), changes(col("regime"), _date_window()), "regime_no"
    ).select(
        "trade_date",
        "regime",
        col("regime_no").cast("int"),
        F.min("trade_date").over(by_regime).alias("regime_start"),
        F.max("trade_date").over(by_regime).alias("regime_end"),
        "stress",
        "mean_return",
        "move_ratio",
        "volume_ratio",
    )


def _with_raw_regime(daily_stress: DataFrame) -> DataFrame:
    """Split days into two clusters at the stress threshold that minimises within-cluster variance.

    In one dimension every threshold can be scored from a running sum, giving the exact 2-means optimum (Otsu, 1979).
    A best threshold always exists, so it is accepted only if the clusters also differ in unsmoothed stress.
    """
    by_stress = Window.orderBy("stress")
    calm_count = count("*").over(by_stress)
    separation = try_divide(
        F.sum("stress").over(by_stress) ** 2,
        calm_count * (count("*").over(_all_days_window()) - calm_count),
    )
    is_turbulent = col("stress") > max_by("stress", "separation").over(
        _all_days_window()
    )
    clustered = daily_stress.withColumn("separation", separation).withColumn(
        "is_turbulent", is_turbulent
    )

    raw_stress = (col("move_ratio") + col("volume_ratio")) / 2
    with_means = clustered.withColumn(
        "level", avg(raw_stress).over(Window.partitionBy("is_turbulent"))
    )
    gap = F.max("level").over(_all_days_window()) - F.min("level").over(
        _all_days_window()
    )
    is_separated = gap > _MIN_REGIME_SEPARATION * stddev_pop(
        raw_stress - col("level")
    ).over(_all_days_window())
    return with_means.withColumn(
        "mood", when(col("is_turbulent") & is_separated, "turbulent").otherwise("calm")
    )


def _with_smoothed_regime(raw_regimes: DataFrame, min_days: int) -> DataFrame:
    """Forward-fill the regime from runs of at least `min_days`, backfilling leading days from the first such run."""
    runs = with_run_no(
        raw_regimes, _date_window(), changes(col("mood"), _date_window())
    )
    meets_min_days = count("*").over(Window.partitionBy("run_no")) >= min_days
    regime = coalesce(
        last("mood", ignorenulls=True).over(cumulative_window(_date_window())),
        first("mood", ignorenulls=True).over(_all_days_window()),
        lit("calm"),
    )
    return runs.withColumn("mood", when(meets_min_days, col("mood"))).withColumn(
        "regime", regime
    )


def _z_score(name: str) -> Column:
    centred = col(name) - avg(name).over(_all_days_window())
    return coalesce(
        try_divide(centred, stddev_pop(name).over(_all_days_window())), lit(0.0)
    )


def _date_window() -> WindowSpec:
    return Window.orderBy("trade_date")


def _all_days_window() -> WindowSpec:
    return _date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


@query
def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each market day as calm or turbulent based on returns and volumes across sectors."""
    return find_regimes(DAILY_PRICES.read(spark, data_dir))
