"""Tests for results that SQL cannot express, using brute-force loops and dense linear algebra as the reference."""

import json
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.building import closes, make_price_df, tick, make_tick_df
from tests.comparing import assert_same_rows, assert_same_table, run_sql
from tests.plain_pandas import bars, to_pandas
from wickline.jobs.publish import publish_price_messages
from wickline.models.shapes import find_similar_charts, similar_charts
from wickline.plans import estimates
from wickline.plans.comovement import market_factor_loadings
from wickline.plans.indicators import mark_swings, smoothed_momentum, trend_swings
from wickline.sources.price_csv import PRICE_FILE_FIELDS
from wickline.sources.tables import DAILY_PRICES


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request, many_partitions) -> str:
    return request.getfixturevalue(request.param)


def test_published_messages_match_source_price_rows(spark, data_dir):
    rows = pq.read_table(DAILY_PRICES.path(data_dir)).to_pylist()
    rows = [
        row for row in rows if row["trade_ts"] and 2024 <= row["trade_ts"].year <= 2026
    ]
    rows.sort(key=lambda row: (row["trade_ts"].date(), row["row_id"]))
    messages = publish_price_messages(spark, data_dir).orderBy("seq").collect()

    assert len(messages) == len(rows)
    for seq, (message, row) in enumerate(zip(messages, rows)):
        assert message[:5] == (
            seq,
            seq // 100,
            row["row_id"],
            row["ticker"],
            row["trade_ts"].date(),
        )
        values = {**row, "trade_ts": str(row["trade_ts"].date())}
        missing = {
            k
            for k, v in values.items()
            if v is None or (isinstance(v, float) and not math.isfinite(v))
        }
        payload = json.loads(message.payload)
        assert payload == {
            field: "" if name in missing else values[name]
            for field, name in PRICE_FILE_FIELDS.items()
        }
        assert not isinstance(payload["Volume"], float)


def test_momentum_matches_brute_force(spark, data_dir):
    def update_ema(ema, value, alpha):
        return value if ema is None else ema + alpha * (value - ema)

    expected = []
    for ticker, ticker_bars in bars(data_dir, "close_price").groupby("ticker"):
        fast = slow = signal = gain = loss = None
        for bar in ticker_bars.itertuples():
            fast = update_ema(fast, bar.close_price, 2 / 13)
            slow = update_ema(slow, bar.close_price, 2 / 27)
            signal = update_ema(signal, fast - slow, 2 / 10)
            if bar.earlier_bars:
                gain = update_ema(
                    gain, max(bar.close_price - bar.previous, 0.0), 1 / 14
                )
                loss = update_ema(
                    loss, max(bar.previous - bar.close_price, 0.0), 1 / 14
                )
            rsi = 100 * gain / (gain + loss) if gain or loss else None
            expected.append(
                (ticker, bar.trade_date, fast, slow, fast - slow, signal, rsi)
            )
    assert_same_rows(smoothed_momentum(spark, data_dir), expected)


def test_swings_match_brute_force(spark, data_dir):
    expected = []
    for ticker, ticker_bars in bars(data_dir, "adj_close").groupby("ticker"):
        rising = True
        extreme = next(ticker_bars.itertuples())
        count = 0
        for bar in ticker_bars.itertuples():
            if (
                bar.adj_close <= 0.8 * extreme.adj_close
                if rising
                else bar.adj_close >= 1.2 * extreme.adj_close
            ):
                count += 1
                kind = "peak" if rising else "trough"
                expected.append(
                    (
                        ticker,
                        count,
                        kind,
                        extreme.trade_date,
                        extreme.adj_close,
                        bar.trade_date,
                    )
                )
                rising, extreme = not rising, bar
            elif (
                bar.adj_close > extreme.adj_close
                if rising
                else bar.adj_close < extreme.adj_close
            ):
                extreme = bar
    assert_same_rows(trend_swings(spark, data_dir), expected)


def test_swing_is_confirmed_at_exact_threshold_and_keeps_first_extreme_on_ties(spark):
    swings = mark_swings(
        make_price_df(spark, closes("A", [100, 100, 80.5, 80, 80, 95.5, 96]))
    ).collect()
    assert [(s.kind, s.swing_date.day, s.confirmed_date.day) for s in swings] == [
        ("peak", 1, 4),
        ("trough", 4, 7),
    ]


def test_market_factor_matches_dense_svd(spark, data_dir):
    returns = bars(data_dir, "adj_close").pivot(
        index="trade_date", columns="ticker", values="change"
    )
    returns = returns.loc[:, (returns.count() >= 60) & (returns.nunique() > 1)]
    matrix = ((returns - returns.mean()) / returns.std(ddof=0)).fillna(0).to_numpy()
    _, singular_values, right_vectors = np.linalg.svd(matrix, full_matrices=False)
    variance_share = float(singular_values[0] ** 2 / (matrix**2).sum())
    loadings = (right_vectors[0] * np.sign(right_vectors[0].sum())).tolist()
    assert_same_rows(
        market_factor_loadings(spark, data_dir),
        [(t, v, variance_share) for t, v in zip(returns, loadings)],
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_similar_charts_have_exact_distances_and_high_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    window_keys, vectors = [], []
    for ticker, ticker_bars in bars(data_dir, "adj_close").groupby("ticker"):
        for stop in range(len(ticker_bars) % 20 + 20, len(ticker_bars) + 1, 20):
            values = ticker_bars.adj_close.to_numpy()[stop - 20 : stop]
            if np.ptp(values):
                window_keys.append((ticker, ticker_bars.trade_date.iloc[stop - 1]))
                vectors.append((values - values.mean()) / values.std())
    vectors = np.array(vectors)
    tickers = np.array([ticker for ticker, _ in window_keys], dtype=object)
    index_by_key = {key: i for i, key in enumerate(window_keys)}

    result = to_pandas(similar_charts(spark, data_dir))
    assert set(result.ticker) == set(tickers)
    hits = 0
    for ticker, matches in result.sort_values(
        ["distance", "match_ticker", "match_end"]
    ).groupby("ticker"):
        distances = np.linalg.norm(vectors - vectors[tickers == ticker][-1], axis=1)
        indices = [
            index_by_key[key] for key in zip(matches.match_ticker, matches.match_end)
        ]
        assert (
            matches.place.tolist() == [1, 2, 3, 4, 5]
            and len(set(indices)) == 5
            and ticker not in tickers[indices]
        )
        assert np.allclose(matches.distance, distances[indices])
        hits += (
            matches.distance <= np.sort(distances[tickers != ticker])[4] + 1e-9
        ).sum()
    assert hits >= 0.95 * len(result)


def test_similar_charts_returns_all_candidates_when_fewer_than_five(spark):
    rows = closes("LONG", [10 + i % 7 + i % 11 for i in range(900)]) + closes(
        "SHORT", list(range(1, 45))
    )
    matches = to_pandas(
        find_similar_charts(make_price_df(spark, rows + closes("FLAT", [5] * 60)))
    )
    assert matches.groupby(["ticker", "match_ticker"]).size().to_dict() == {
        ("LONG", "SHORT"): 2,
        ("SHORT", "LONG"): 5,
    }


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT ['minute', 'hour', 'all'][n] AS grain,
            [date_trunc('minute', msg_ts), date_trunc('hour', msg_ts), NULL][n] AS period_start,
            count(DISTINCT ticker) AS tickers, count(DISTINCT (ticker, trade_date)) AS ticker_days
        FROM (SELECT *, unnest([1, 2, 3]) AS n FROM live_ticks) WHERE ticker || trade_date IS NOT NULL GROUP BY ALL"""
    result = to_pandas(estimates.approx_active_tickers(spark, data_dir))
    joined = result.merge(run_sql(exact_sql, data_dir).to_pandas(), "outer")
    for estimate, exact in (
        (joined.ticker_estimate, joined.tickers),
        (joined.ticker_day_estimate, joined.ticker_days),
    ):
        assert ((estimate - exact).abs() <= np.maximum(2, 0.05 * exact)).all()


def test_activity_sketches_have_bounded_size_and_merge_across_batches(spark):
    ticks = spark.range(400_000).selectExpr(
        "timestamp_seconds(id % 120) AS msg_ts",
        "string(id % 250000) AS ticker",
        "'d' AS trade_date",
        "id",
    )
    first, second = (
        estimates.sketch_activity(ticks.where(predicate))
        for predicate in ("id < 300000", "id > 9")
    )
    sketches = first.union(second)
    assert sketches.selectExpr("max(length(tickers))").first()[0] < 17_000
    overall = estimates.estimate_activity(sketches).where("grain = 'all'").first()
    assert overall.ticker_estimate == pytest.approx(250_000, rel=0.05)


def test_heavy_hitters_include_all_frequent_tickers_and_no_rare_ones(spark, data_dir):
    exact_sql = """
        SELECT date_trunc('hour', msg_ts) AS hour_start, ticker, count(*) AS own,
            sum(own) OVER (PARTITION BY hour_start)::BIGINT AS total
        FROM live_ticks WHERE ticker IS NOT NULL GROUP BY hour_start, ticker"""
    result = to_pandas(estimates.approx_heavy_tickers(spark, data_dir))
    joined = run_sql(exact_sql, data_dir).to_pandas().merge(result, "outer")
    reported = joined.dropna(subset="row_estimate")
    assert joined[joined.own >= 0.01 * joined.total].row_estimate.notna().all()
    assert (reported.own >= 0.005 * reported.total).all() and (
        reported.hour_rows == reported.total
    ).all()
    assert (
        (reported.row_estimate - reported.own).abs() <= 0.005 * reported.total
    ).all()


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    ticker = "if(id % 100 = 0, '', if(id % 250 = 1, 'LIGHT', if(id % 4 = 3, 'HOT', string(id))))"
    ticks = spark.range(500_000).selectExpr(
        "timestamp_seconds(id % 3600) AS msg_ts", f"{ticker} AS ticker"
    )
    estimated_counts = {
        row.ticker: row.row_estimate
        for row in estimates.estimate_heavy_tickers(ticks).collect()
    }
    assert estimated_counts == pytest.approx({"": 5_000, "HOT": 125_000}, abs=1_250)


def test_heavy_hitter_counts_include_redelivered_ticks(spark):
    ticks = make_tick_df(spark, [tick(1, 0)] * 3 + [tick(2, 1, None)])
    assert [row[1:] for row in estimates.estimate_heavy_tickers(ticks).collect()] == [
        ("A", 3, 3)
    ]


def test_approx_quantiles_are_input_values_within_rank_error(spark, data_dir):
    values_sql = """
        SELECT sector, year(trade_ts)::INTEGER AS trade_year, measure, count(*) AS value_count, list(value) AS members
        FROM (
            SELECT *, unnest(['close', 'volume']) AS measure, unnest([close_price, volume]) AS value FROM daily_prices
        )
        WHERE isfinite(value) AND sector IS NOT NULL AND trade_ts IS NOT NULL GROUP BY ALL"""
    groups = run_sql(values_sql, data_dir)
    result = estimates.approx_sector_quantiles(spark, data_dir).toArrow()
    assert_same_table(result.select(range(4)), groups.select(range(4)))
    for group in result.to_pandas().merge(groups.to_pandas()).itertuples():
        assert group.p05 <= group.p50 <= group.p95
        for estimate, q in ((group.p05, 0.05), (group.p50, 0.5), (group.p95, 0.95)):
            assert estimate in group.members
            assert (group.members < estimate).mean() <= q + 0.005 and (
                group.members <= estimate
            ).mean() >= q - 0.005
