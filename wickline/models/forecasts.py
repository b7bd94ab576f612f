"""One-day-ahead forecasts of volume and spike risk, and prediction intervals for the close.

Each model is trained on the bars before a cutoff date and saved as a few named weights, so later days can be scored
without retraining. A bar's features come only from earlier bars of the same ticker.
"""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    create_map,
    exp,
    explode,
    lit,
    log,
    percentile,
    rint,
    row_number,
)

from wickline.catalog import query
from wickline.defaults import LIVE_START_DATE
from wickline.functions.dates import before_day
from wickline.functions.numbers import clamp, has_variation
from wickline.operators.bars import (
    BAR_KEY,
    adjusted_bars,
    ticker_window,
    previous,
    volume_bars,
    with_returns,
)
from wickline.sources.tables import DAILY_PRICES
from wickline.storage.scratch import materialize, create_scratch_folder
from wickline.storage.table import TableSpec

Weights = Mapping[str, float]

MIN_HISTORY_BARS = 20
SPIKE_RETURN = 0.05

# Features clip the daily absolute log return to these bounds, so that one bad print cannot inflate a ticker's
# volatility for months and a flat price still yields an interval of non-zero width.
_MOVE_BOUNDS = (1e-4, 0.1)
_MAX_LOG_VOLUME = math.log(2**63)
_RIDGE_PENALTY = 1e-4

# Bin width for the log volatility features. Given the bounds above, each feature has about 70 bins.
_GRID_STEP = 0.1

# Heuristic fallback weights, saved when the training data is empty or has no variation.
_DEFAULT_VOLUME_MODEL = {
    "intercept": 0.0,
    "last_1": 0.4,
    "last_2": 0.0,
    "last_5": 0.0,
    "all_time": 0.0,
}
_DEFAULT_SPIKE_MODEL = {
    "intercept": 9.0,
    "move_5": 1.0,
    "move_20": 1.0,
    "move_all_time": 1.0,
}
_DEFAULT_BAND_MODEL = {"low": -2.0, "high": 2.0}

_MODEL_SPEC = TableSpec("term string, weight double", keys=("term",))


def train_volume_model(
    prices: DataFrame, model_path: str, cutoff: date = LIVE_START_DATE
) -> None:
    """Regress log volume on its trailing means, with the label and features centred on the 20-bar trailing mean."""
    label = (log("volume") - col("usual")).alias("label")
    training_data = _build_volume_features(
        _filter_before_cutoff(prices, cutoff)
    ).select(label, *_feature_names(_DEFAULT_VOLUME_MODEL))
    weights = _fit(
        GeneralizedLinearRegression(family="gaussian", regParam=_RIDGE_PENALTY),
        training_data,
        _DEFAULT_VOLUME_MODEL,
    )
    save_model(prices.sparkSession, model_path, weights)


def forecast_volumes(
    prices: DataFrame, model_path: str, since: date = LIVE_START_DATE
) -> DataFrame:
    """Return the predicted and actual volume for bars on or after `since`."""
    log_volume = col("usual") + _linear_predictor(
        load_model(prices.sparkSession, model_path)
    )
    predicted = exp(clamp(log_volume, 0.0, _MAX_LOG_VOLUME)).alias("predicted_volume")
    bars = _build_volume_features(prices).filter(col("trade_date") >= since)
    return bars.select(*BAR_KEY, "volume", "prev_volume", predicted)


def train_spike_model(
    prices: DataFrame, model_path: str, cutoff: date = LIVE_START_DATE
) -> None:
    """Fit a logistic regression that predicts absolute returns of 5% or more from recent and long-run volatility.

    The history is scanned once and aggregated into counts over a bounded number of feature bins, so the solver iterates
    only over those counts.
    """
    binned_features = [
        (rint(col(name) / _GRID_STEP) * _GRID_STEP).alias(name)
        for name in _feature_names(_DEFAULT_SPIKE_MODEL)
    ]
    training_data = (
        _build_move_features(_filter_before_cutoff(prices, cutoff))
        .groupBy(_is_spike().cast("double").alias("label"), *binned_features)
        .count()
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=_RIDGE_PENALTY, tol=1e-3
    )
    save_model(
        prices.sparkSession,
        model_path,
        _fit(estimator, training_data, _DEFAULT_SPIKE_MODEL),
    )


def forecast_spike_risk(
    prices: DataFrame, model_path: str, since: date = LIVE_START_DATE
) -> DataFrame:
    """Return the predicted probability of a spike or crash and the actual outcome for bars on or after `since`."""
    log_odds = _linear_predictor(load_model(prices.sparkSession, model_path))
    return (
        _build_move_features(prices)
        .filter(col("trade_date") >= since)
        .select(
            *BAR_KEY,
            _is_spike().alias("is_spike"),
            (1 / (1 + exp(-log_odds))).alias("spike_probability"),
        )
    )


def train_band_model(
    prices: DataFrame,
    model_path: str,
    cutoff: date = LIVE_START_DATE,
    coverage: float = 0.9,
) -> None:
    """Estimate the quantiles of volatility-scaled log returns that bound a central interval with the given `coverage`.

    Scaled returns are clipped and rounded to three decimals, so exact quantiles need only a fixed-size histogram.
    """
    scaled_return = (
        rint(clamp(col("log_return") / _expected_move(), -20.0, 20.0) * 1000) / 1000
    )
    quantiles = percentile(scaled_return, [(1 - coverage) / 2, (1 + coverage) / 2])
    low, high = _build_move_features(_filter_before_cutoff(prices, cutoff)).agg(
        quantiles
    ).first()[0] or (0.0, 0.0)
    save_model(
        prices.sparkSession,
        model_path,
        {"low": low, "high": high} if low < high else _DEFAULT_BAND_MODEL,
    )


def forecast_close_bands(
    prices: DataFrame, model_path: str, since: date = LIVE_START_DATE
) -> DataFrame:
    """Return the prediction interval and actual value of the adjusted close for bars on or after `since`."""
    multipliers = load_model(prices.sparkSession, model_path)
    bounds = [
        (col("prev_adj_close") * exp(multipliers[bound] * _expected_move())).alias(
            f"band_{bound}"
        )
        for bound in ("low", "high")
    ]
    bars = _build_move_features(prices).filter(col("trade_date") >= since)
    return bars.select(*BAR_KEY, "adj_close", "prev_adj_close", *bounds)


def save_model(spark: SparkSession, path: str, weights: Weights) -> None:
    """Save weights in one atomic commit, so a concurrent scoring job sees either the old model or the new one."""
    weight_map = create_map(
        *[
            lit(item)
            for term, weight in weights.items()
            for item in (term, float(weight))
        ]
    )
    _MODEL_SPEC.at(spark, path).commit(
        spark.range(1, numPartitions=1).select(
            explode(weight_map).alias("term", "weight")
        )
    )


def load_model(spark: SparkSession, path: str) -> Weights:
    """Load the weights of a saved model."""
    weights = dict(_MODEL_SPEC.at(spark, path).read().collect())
    if not weights:
        raise FileNotFoundError(f"no model has been trained at {path}")
    return weights


def _filter_before_cutoff(prices: DataFrame, cutoff: date) -> DataFrame:
    return prices.filter(before_day("trade_ts", cutoff))


def _trailing_mean(column: str, num_bars: int | None = None) -> Column:
    return avg(column).over(
        ticker_window().rowsBetween(
            -num_bars if num_bars else Window.unboundedPreceding, -1
        )
    )


def _build_volume_features(prices: DataFrame) -> DataFrame:
    baseline = _trailing_mean("log_volume", MIN_HISTORY_BARS)
    lookbacks = {"last_1": 1, "last_2": 2, "last_5": 5, "all_time": None}
    features = {
        "bar_no": row_number().over(ticker_window()),
        "prev_volume": previous("volume"),
        "usual": baseline,
        **{
            name: _trailing_mean("log_volume", num_bars)
            for name, num_bars in lookbacks.items()
        },
    }
    return (
        volume_bars(prices)
        .withColumn("log_volume", log("volume"))
        .withColumns(features)
        .filter(col("bar_no") > MIN_HISTORY_BARS)
        .withColumns({name: col(name) - col("usual") for name in lookbacks})
    )


def _build_move_features(prices: DataFrame) -> DataFrame:
    lookbacks = {"move_5": 5, "move_20": 20, "move_all_time": None}
    features = {
        name: log(_trailing_mean("move", num_bars))
        for name, num_bars in lookbacks.items()
    }
    return (
        with_returns(adjusted_bars(prices))
        .withColumn("prev_adj_close", previous("adj_close"))
        .filter(col("daily_return").isNotNull())
        .withColumn("log_return", log("adj_close") - log("prev_adj_close"))
        .withColumn("move", clamp(F.abs("log_return"), *_MOVE_BOUNDS))
        .withColumns({"return_no": row_number().over(ticker_window()), **features})
        .filter(col("return_no") > MIN_HISTORY_BARS)
    )


def _is_spike() -> Column:
    return F.abs("daily_return") >= SPIKE_RETURN


def _expected_move() -> Column:
    return (exp("move_5") + exp("move_20") + exp("move_all_time")) / 3


def _feature_names(weights: Weights) -> list[str]:
    return sorted(term for term in weights if term != "intercept")


def _linear_predictor(weights: Weights) -> Column:
    return sum(
        (weights[name] * col(name) for name in _feature_names(weights)),
        lit(weights["intercept"]),
    )


def _fit(
    estimator: GeneralizedLinearRegression,
    training_data: DataFrame,
    default_weights: Weights,
) -> Weights:
    """Fit weights for the terms in `default_weights`, falling back to the defaults if the labels have no variation."""
    feature_columns = _feature_names(default_weights)
    training_data = materialize(training_data, "examples")
    if not training_data.agg(has_variation("label")).first()[0]:
        return default_weights
    model = estimator.fit(
        VectorAssembler(inputCols=feature_columns, outputCol="features").transform(
            training_data
        )
    )
    return {
        "intercept": model.intercept,
        **dict(zip(feature_columns, model.coefficients.toArray())),
    }


@query
def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's next-day volume in the live period with a model trained on historical data."""
    prices = DAILY_PRICES.read(spark, data_dir)
    model_path = create_scratch_folder(spark, "volume-model").path
    train_volume_model(prices, model_path)
    return forecast_volumes(prices, model_path)


@query
def spike_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticker's probability of a spike or crash on its next trading day in the live period."""
    prices = DAILY_PRICES.read(spark, data_dir)
    model_path = create_scratch_folder(spark, "spike-model").path
    train_spike_model(prices, model_path)
    return forecast_spike_risk(prices, model_path)


@query
def close_forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% prediction interval for each ticker's next adjusted close in the live period."""
    prices = DAILY_PRICES.read(spark, data_dir)
    model_path = create_scratch_folder(spark, "band-model").path
    train_band_model(prices, model_path)
    return forecast_close_bands(prices, model_path)
