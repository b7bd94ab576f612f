"""Tests that evaluate the models on held-out days and labels."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.building import closes, append_parquet_file, make_price_df, tick
from tests.comparing import assert_same_rows, assert_same_table
from tests.plain_pandas import bars, to_pandas
from wickline.functions.dates import before_day
from wickline.models import anomalies, behaviour, forecasts, regimes
from wickline.sources.replay import stream_table
from wickline.sources.tables import DAILY_PRICES, LIVE_TICKS
from wickline.streaming.runner import AVAILABLE_NOW_TRIGGER

CUTOFF = date(2024, 1, 1)
FORECASTS = {
    "volume": (forecasts.train_volume_model, forecasts.forecast_volumes),
    "spike": (forecasts.train_spike_model, forecasts.forecast_spike_risk),
    "band": (forecasts.train_band_model, forecasts.forecast_close_bands),
}


def to_row_tuples(pdf: pd.DataFrame, *columns: str) -> list[tuple]:
    return list(pdf[["ticker", *columns]].itertuples(index=False, name=None))


def held_out(data_dir: str, column: str, min_prior_bars: int) -> pd.DataFrame:
    all_bars = bars(data_dir, column)
    return all_bars[
        (all_bars.trade_date >= CUTOFF) & (all_bars.earlier_bars >= min_prior_bars)
    ]


def test_volume_forecast_beats_naive_baseline(spark, medium_dir):
    result = to_pandas(forecasts.volume_forecast(spark, medium_dir))
    model_error, naive_error = (
        np.sqrt(np.mean(np.log(pred / result.volume) ** 2))
        for pred in (result.predicted_volume, result.prev_volume)
    )
    assert model_error <= 0.9 * naive_error


def test_spike_risk_meets_auc_and_calibration_thresholds(spark, medium_dir):
    result = to_pandas(forecasts.spike_risk_model(spark, medium_dir))
    positives = result.spike_probability[result.is_spike]
    negatives = result.spike_probability[~result.is_spike]
    assert np.greater.outer(positives.to_numpy(), negatives.to_numpy()).mean() >= 0.78
    assert result.spike_probability.mean() == pytest.approx(
        result.is_spike.mean(), rel=0.3
    )


def test_bands_have_90_percent_coverage_and_beat_fixed_bands(spark, medium_dir):
    result = to_pandas(forecasts.close_forecast_bands(spark, medium_dir))

    def interval_score(low, high):
        exceedance = np.maximum(low - result.adj_close, 0) + np.maximum(
            result.adj_close - high, 0
        )
        return ((high - low + 20 * exceedance) / result.prev_adj_close).mean()

    history = bars(medium_dir, "adj_close")
    quantiles = history[history.trade_date < CUTOFF].change.quantile([0.05, 0.95])
    fixed_bounds = [result.prev_adj_close * (1 + quantile) for quantile in quantiles]
    assert result.adj_close.between(
        result.band_low, result.band_high
    ).mean() == pytest.approx(0.9, abs=0.02)
    assert interval_score(result.band_low, result.band_high) < interval_score(
        *fixed_bounds
    )


def test_forecasts_cover_exactly_the_held_out_bars_with_enough_history(
    spark, awkward_dir
):
    volumes = to_pandas(forecasts.volume_forecast(spark, awkward_dir))
    expected = held_out(awkward_dir, "volume", 20).astype(
        {"volume": int, "previous": int}
    )
    assert_same_rows(
        to_row_tuples(volumes, "trade_date", "volume", "prev_volume"),
        to_row_tuples(expected, "trade_date", "volume", "previous"),
    )
    assert volumes.predicted_volume.between(1, 1e19).all()

    expected = held_out(awkward_dir, "adj_close", 21).assign(
        is_spike=lambda pdf: pdf.change.abs() >= 0.05
    )
    risks = to_pandas(forecasts.spike_risk_model(spark, awkward_dir))
    assert_same_rows(
        to_row_tuples(risks, "trade_date", "is_spike"),
        to_row_tuples(expected, "trade_date", "is_spike"),
    )
    assert risks.spike_probability.between(0, 1).all()

    bands = to_pandas(forecasts.close_forecast_bands(spark, awkward_dir))
    assert_same_rows(
        to_row_tuples(bands, "trade_date", "prev_adj_close"),
        to_row_tuples(expected, "trade_date", "previous"),
    )
    assert (bands.band_low < bands.band_high).all() and np.isfinite(
        bands.band_high
    ).all()


@pytest.mark.parametrize("kind", FORECASTS)
def test_forecast_has_no_lookahead_bias(spark, small_dir, tmp_path, kind):
    train, forecast = FORECASTS[kind]
    forecast_date = date(2024, 1, 18)
    prices_df = DAILY_PRICES.read(spark, small_dir)
    factor = when(before_day("trade_ts", forecast_date), 1).otherwise(3)
    altered_df = prices_df.withColumns(
        {name: col(name) * factor for name in ("adj_close", "volume")}
    )

    results = []
    for name, history_df in (("true", prices_df), ("altered", altered_df)):
        train(history_df, str(tmp_path / name))
        scored_df = forecast(history_df, str(tmp_path / name)).where(
            col("trade_date") <= forecast_date
        )
        results.append(scored_df.drop("volume", "is_spike", "adj_close").toArrow())
    assert forecast_date in results[0]["trade_date"].to_pylist()
    assert_same_table(*results)


@pytest.mark.parametrize("kind", FORECASTS)
def test_scores_constant_price_ticker_with_empty_training_set(spark, tmp_path, kind):
    train, forecast = FORECASTS[kind]
    prices_df = make_price_df(spark, closes("A", [10] * 30, "2024-01-01", volume=100))
    with pytest.raises(FileNotFoundError):
        forecast(prices_df, str(tmp_path))
    train(prices_df, str(tmp_path))
    prediction = (
        forecast(prices_df, str(tmp_path), since=date(2024, 1, 30)).first().asDict()
    )
    assert prediction.get("predicted_volume", 100) == pytest.approx(100)
    assert prediction.get("spike_probability", 0) < 0.01
    assert prediction.get("band_low", 0) < 10 < prediction.get("band_high", 11)


@pytest.mark.parametrize(
    "tables", ["small_dir", "medium_dir", "large_dir", "awkward_dir"]
)
def test_clusters_converge_with_low_inertia(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = to_pandas(behaviour.ticker_behaviour_clusters(spark, data_dir))
    expected = [
        (
            ticker,
            group.change.std(),
            group.adj_close.mean(),
            group.volume[group.volume > 0].mean(),
        )
        for ticker, group in bars(data_dir, "adj_close").groupby("ticker")
        if group.change.count() >= 60 and group.change.nunique() > 1
    ]
    feature_cols = ["return_stddev", "mean_price", "mean_volume"]
    assert_same_rows(to_row_tuples(result, *feature_cols), expected)

    log_features = np.log(result[feature_cols])
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    centroids = scaled_features.groupby(result.cluster_no).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert centroids.index.tolist() == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == result.cluster_no).mean() >= 0.98
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.5 * (scaled_features**2).to_numpy().sum()
    )


def test_clustering_handles_fewer_tickers_than_clusters(spark):
    prices_df = make_price_df(
        spark,
        closes("A", [10, 11] * 40, volume=5) + closes("B", [10, 11] * 40, volume=5),
    )
    assert [
        row.cluster_no for row in behaviour.cluster_tickers(prices_df).collect()
    ] == [0, 0]


def test_clustering_handles_overflowing_returns(spark):
    series = {"A": [10, 11], "B": [50, 90], "WILD": [1e-300, 1e300]}
    rows = [
        row
        for ticker, pair in series.items()
        for row in closes(ticker, pair * 40, volume=5)
    ]
    assert (
        behaviour.cluster_tickers(make_price_df(spark, rows))
        .where("cluster_no IS NOT NULL")
        .count()
        == 3
    )


def test_sector_prediction_recovers_known_labels(spark, medium_dir):
    result = to_pandas(behaviour.infer_missing_sector(spark, medium_dir))
    labelled = result.dropna(subset="known_sector")
    assert len(labelled) < len(result) and set(result.predicted_sector) <= set(
        labelled.known_sector
    )
    assert (labelled.known_sector == labelled.predicted_sector).mean() >= 0.9


def test_sector_prediction_covers_every_ticker_with_enough_returns(spark, awkward_dir):
    by_ticker = bars(awkward_dir, "adj_close").groupby("ticker")
    expected = by_ticker.sector.last()[by_ticker.change.count() >= 60].reset_index()
    result = to_pandas(behaviour.infer_missing_sector(spark, awkward_dir))
    assert_same_rows(
        to_row_tuples(result, "known_sector"), to_row_tuples(expected, "sector")
    )
    assert set(result.predicted_sector) <= set(expected.sector.dropna())


def test_sector_prediction_excludes_own_label(spark):
    rows = closes("A", [10, 11] * 40, sector="Mine") + closes(
        "B", [10, 12] * 40, "2010-01-01"
    )
    assert_same_rows(
        behaviour.predict_sectors(make_price_df(spark, rows)),
        [("A", "Mine", None), ("B", None, "Mine")],
    )


def test_regimes_detect_high_volatility_period_and_ignore_single_day_outlier(spark):
    rng = np.random.default_rng(3)
    is_turbulent = (np.arange(300) >= 100) & (np.arange(300) < 160)
    rows = []
    for i in range(12):
        returns = rng.normal(0, 0.01, 300) * np.where(is_turbulent, 2.5, 1)
        returns[240] = -0.1
        ticker_rows = closes(
            f"T{i}", 100 * np.exp(returns.cumsum()), sector=f"S{i % 3}"
        )
        volumes = rng.lognormal(10, 0.3, 300) * np.where(is_turbulent, 1.6, 1)
        rows += [
            {**row, "volume": int(volume)} for row, volume in zip(ticker_rows, volumes)
        ]
    result = to_pandas(regimes.find_regimes(make_price_df(spark, rows))).sort_values(
        "trade_date"
    )
    assert result.groupby("regime_no").regime.first().tolist() == [
        "calm",
        "turbulent",
        "calm",
    ]
    assert ((result.regime == "turbulent") == is_turbulent[1:]).mean() >= 0.97


@pytest.mark.parametrize("seed", range(3))
def test_constant_volatility_yields_single_calm_regime(spark, seed):
    rng, rows = np.random.default_rng(seed), []
    for i in range(12):
        ticker_rows = closes(
            f"T{i}", 100 * np.exp(rng.normal(0, 0.01, 300).cumsum()), sector=f"S{i % 3}"
        )
        rows += [
            {**row, "volume": int(volume)}
            for row, volume in zip(ticker_rows, rng.lognormal(10, 0.3, 300))
        ]
    result = regimes.find_regimes(make_price_df(spark, rows))
    assert result.select("regime", "regime_no").distinct().collect() == [("calm", 1)]


# The prices in awkward_dir are generated with constant volatility.
@pytest.mark.parametrize(
    ("tables", "by_rising_moves"),
    [("medium_dir", ["calm", "turbulent"]), ("awkward_dir", ["calm"])],
)
def test_regimes_meet_min_duration_and_cover_every_day_with_a_return(
    spark, request, tables, by_rising_moves
):
    data_dir = request.getfixturevalue(tables)
    result = to_pandas(regimes.market_regimes(spark, data_dir))
    assert sorted(result.trade_date) == sorted(
        set(bars(data_dir, "adj_close").dropna(subset="change").trade_date)
    )
    assert result.groupby("regime_no").size().min() >= 10
    assert (
        result.groupby("regime").move_ratio.mean().sort_values().index.tolist()
        == by_rising_moves
    )


def test_flags_anomalous_ticks_against_per_ticker_baseline(spark, tmp_path):
    rng = np.random.default_rng(5)
    history = []
    for ticker, volatility in (("CALM", 0.002), ("WILD", 0.05), ("MID", 0.01)):
        for row in closes(
            ticker, 100 * np.exp(rng.normal(0, volatility, 80)), open_price=100.0
        ):
            high_low = {
                "high_price": max(100.0, row["close_price"]),
                "low_price": min(100.0, row["close_price"]),
            }
            history.append({**row, **high_low, "volume": int(rng.lognormal(10, 0.2))})
    baseline_dir = str(tmp_path / "norms")
    output = str(tmp_path / "out")
    anomalies.learn_norms(make_price_df(spark, history), baseline_dir)

    defaults = {
        "open_price": 100.0,
        "high_price": 100.1,
        "low_price": 100.0,
        "volume": 500,
    }
    ticks = [
        tick(1, 0, "CALM", 100.1, **defaults),
        tick(2, 1, "CALM", 106.0, **defaults),
        tick(3, 2, "WILD", 106.0, **defaults),
        tick(4, 3, "CALM", 100.1, **{**defaults, "volume": 10**7}),
        tick(5, 4, "NEW", 1001.0, **defaults),
        tick(6, 5, "CALM", None),
        tick(7, 6, "CALM", 0.0, **defaults),
        tick(8, 7, "CALM", 100.1, **{**defaults, "low_price": -100.0}),
    ]
    for batch in (ticks[:4], ticks[2:]):
        append_parquet_file(tmp_path, LIVE_TICKS, batch)
        stream_df = stream_table(spark, str(tmp_path), LIVE_TICKS)
        anomalies.start_anomaly_scoring(
            stream_df, baseline_dir, output, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    scores = anomalies.read_anomaly_scores(spark, output).orderBy("tick_id").collect()
    assert [row.is_anomaly for row in scores] == [
        False,
        True,
        False,
        True,
        True,
        False,
        True,
        True,
    ]
    expected_reasons = [
        "unusual_move",
        "unusual_volume",
        "unusual_move",
        "impossible_price",
        "impossible_price",
    ]
    assert [row.reason for row in scores if row.is_anomaly] == expected_reasons
    assert [row.tick_id for row in scores if row.baseline == "market"] == [5]
    assert scores[5].anomaly_score is None


def test_flags_misplaced_decimal_points_with_low_overall_anomaly_rate(
    spark, medium_dir
):
    scores = to_pandas(
        anomalies.stream_tick_anomaly_scores(spark, medium_dir)
    ).set_index("tick_id")
    ticks = (
        pd.read_parquet(LIVE_TICKS.path(medium_dir))
        .dropna(subset="ticker")
        .drop_duplicates()
        .set_index("tick_id")
    )
    ratio = ticks.close_price / ticks.open_price
    decimal_error_ids = ticks.index[ratio.between(5, 500) | ratio.between(0.001, 0.2)]
    assert sorted(scores.index) == sorted(ticks.index)
    assert len(decimal_error_ids) > 0 and scores.is_anomaly[decimal_error_ids].all()
    assert scores.is_anomaly.mean() < 0.02
