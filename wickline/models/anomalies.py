"""Anomaly scoring of live ticks against per-ticker historical baselines.

A tick is the current day's partial candle, so it is compared with the ticker's past candles on three measures: return
since the open, high-low range and volume. All are ratios or logarithms, so they stay valid as price levels change.
Baselines use medians and interquartile ranges so that bad prints in the history do not inflate them.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    percentile,
    percentile_approx,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wickline.catalog import query
from wickline.defaults import LIVE_START_DATE
from wickline.functions.candles import any_price_matches
from wickline.functions.columns import first_matching_label
from wickline.functions.dates import before_day
from wickline.functions.numbers import positive
from wickline.operators.bars import close_bars
from wickline.operators.skew import salted_lookup
from wickline.sources.replay import stream_table
from wickline.sources.tables import DAILY_PRICES, LIVE_TICKS
from wickline.storage.scratch import create_scratch_folder
from wickline.storage.table import TableSpec
from wickline.streaming.new_ticks import start_deduplicated_stream
from wickline.streaming.runner import REFRESH_TRIGGER, AVAILABLE_NOW_TRIGGER, Trigger

ANOMALY_THRESHOLD = 8.0
MIN_BARS = 20

_MEASURES = ("move", "range", "volume")
_BASELINE_COLUMNS = tuple(
    f"{measure}_{stat}" for measure in _MEASURES for stat in ("centre", "spread")
)

# The interquartile range of a standard normal distribution, and a minimum spread for tickers with no variation.
_NORMAL_IQR = 1.349
_MIN_SPREAD = 1e-3

_BASELINES_SPEC = TableSpec(
    ", ".join(["ticker string", *(f"{name} double" for name in _BASELINE_COLUMNS)]),
    keys=("ticker",),
)
_SCORES_SPEC = TableSpec(
    "tick_id bigint, msg_ts timestamp_ltz, ticker string, close_price double, volume bigint, baseline string, "
    "move_score double, range_score double, volume_score double, anomaly_score double, is_anomaly boolean, "
    "reason string"
)


def learn_norms(
    prices: DataFrame, model_path: str, cutoff: date = LIVE_START_DATE
) -> None:
    """Save each measure's baseline (median and scaled IQR) for every ticker with enough bars before `cutoff`."""
    bars = close_bars(
        prices.filter(before_day("trade_ts", cutoff)),
        "open_price",
        "high_price",
        "low_price",
        "volume",
    )
    agg_exprs = []
    for name, value in _measure_columns().items():
        quartiles = percentile(value, [0.25, 0.5, 0.75])
        spread = (quartiles[2] - quartiles[0]) / _NORMAL_IQR
        agg_exprs += [
            quartiles[1].alias(f"{name}_centre"),
            spread.alias(f"{name}_spread"),
        ]
    baselines = (
        bars.groupBy("ticker")
        .agg(count("*").alias("bars"), *agg_exprs)
        .filter(col("bars") >= MIN_BARS)
    )
    _BASELINES_SPEC.at(prices.sparkSession, model_path).commit(baselines)


def start_anomaly_scoring(
    ticks: DataFrame,
    model_path: str,
    output: str,
    trigger: Trigger = REFRESH_TRIGGER,
    threshold: float = ANOMALY_THRESHOLD,
) -> StreamingQuery:
    """Start a stream that computes robust z-scores for ticks and flags those at or above `threshold`.

    Ticks with a null ticker are dropped. Tickers without a baseline fall back to the market-wide median baseline, as
    recorded in `baseline`. Range and volume accumulate during the day, so only their positive deviations count. A
    measure with invalid inputs gets a null score, but non-positive prices and negative volumes are flagged as
    impossible. `reason` records why a tick was flagged.
    """
    spark = ticks.sparkSession
    baselines = _BASELINES_SPEC.at(spark, model_path).read()
    scores_table = _SCORES_SPEC.at(spark, output)
    market_baseline = baselines.agg(
        *[percentile_approx(name, 0.5).alias(name) for name in _BASELINE_COLUMNS]
    ).first()

    def score_measure(name: str, value: Column) -> Column:
        centre, spread = (
            coalesce(column, lit(market_baseline[column]))
            for column in (f"{name}_centre", f"{name}_spread")
        )
        z_score = (value - centre) / greatest(spread, lit(_MIN_SPREAD))
        return (
            F.abs(z_score)
            if name == "move"
            else when(z_score < 0, 0.0).otherwise(z_score)
        )

    score_columns = {
        f"{name}_score": score_measure(name, value)
        for name, value in _measure_columns().items()
    }
    baseline_source = first_matching_label(
        {"ticker": coalesce(*_BASELINE_COLUMNS).isNotNull()}, otherwise="market"
    )
    reasons = {
        "impossible_price": any_price_matches(lambda price: price <= 0),
        "impossible_volume": col("volume") < 0,
        **{f"unusual_{name}": col(f"{name}_score") >= threshold for name in _MEASURES},
    }

    def score_batch(
        new_ticks: DataFrame, partition_filter: Column, batch_id: int
    ) -> None:
        scored = (
            salted_lookup(new_ticks, baselines, "ticker", spread_by="tick_id")
            .withColumns({**score_columns, "baseline": baseline_source})
            .withColumns(
                {
                    "anomaly_score": greatest(*score_columns),
                    "reason": first_matching_label(reasons),
                }
            )
            .withColumn("is_anomaly", col("reason").isNotNull())
        )
        scores_table.commit(scored, batch_id)

    return start_deduplicated_stream(
        ticks.filter(col("ticker").isNotNull()).drop("trade_date"),
        score_batch,
        output,
        trigger,
    )


def read_anomaly_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the anomaly scores table, with one row per scored tick."""
    return _SCORES_SPEC.at(spark, output).read()


def _measure_columns() -> dict[str, Column]:
    return {
        "move": log(positive("close_price")) - log(positive("open_price")),
        "range": F.abs(log(positive("high_price")) - log(positive("low_price"))),
        "volume": log("volume"),
    }


@query
def stream_tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each live tick on arrival against its ticker's price and volume baselines."""
    scratch_dir = create_scratch_folder(spark, "anomalies")
    learn_norms(DAILY_PRICES.read(spark, data_dir), scratch_dir.child("norms"))
    ticks = stream_table(spark, data_dir, LIVE_TICKS)
    start_anomaly_scoring(
        ticks,
        scratch_dir.child("norms"),
        scratch_dir.child("scores"),
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return read_anomaly_scores(spark, scratch_dir.child("scores"))
