"""Test skew-handling operators against plain Python. Data stays in many partitions to exercise every boundary."""

import random
from datetime import date, timedelta
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from tests.building import frame, settings
from tests.comparing import assert_same_rows, assert_same_table, run_sql
from tests.plain_pandas import find_connected_components
from wickline.catalog import load_reference_sql
from wickline.operators import ordering
from wickline.operators.asof import latest_as_of
from wickline.operators.components import component_roots
from wickline.operators.latest import latest_per_key
from wickline.operators.nearby import max_measure, total, with_range_aggregates
from wickline.operators.neighbours import find_cross_owner_neighbours
from wickline.operators.pruning import coalesce_spans
from wickline.operators.ranges import aggregate_over_ranges
from wickline.operators.skew import salted_lookup, with_group_aggregates
from wickline.operators.smoothing import ExponentialSmoother
from wickline.plans.comovement import find_peers, group_by_comovement

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "key string, time bigint, value bigint"


@pytest.fixture(scope="module")
def events() -> list[tuple[str, int, int]]:
    """Return randomly ordered events with distinct positive and negative times, skewed towards one hot key."""
    rng = random.Random(11)
    return [
        (rng.choice("HHHHHHABC"), time, rng.randrange(50))
        for time in rng.sample(range(-500, 500), 400)
    ]


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_latest_per_key_keeps_entire_row_including_nulls(spark, kind):
    df = frame(spark, SCHEMA, [("A", 1, 5), ("A", 2, None), (None, 1, 7), (None, 0, 8)])
    latest_df = latest_per_key(
        df.withColumn("value", col("value").cast(kind)), ["key"], ["time"]
    )
    assert_same_rows(
        latest_df.withColumn("value", col("value").cast("int")),
        [("A", 2, None), (None, 1, 7)],
    )


def test_hot_key_is_split_into_balanced_slices(spark):
    df = spark.range(20_000).selectExpr("'HOT' AS key", "if(id = 0, -9e18, id) AS time")
    sizes = [
        size
        for _, size in ordering.with_range_slice(df, ["key", "time"])
        .groupBy(ordering.SLICE)
        .count()
        .collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 20_000 / 5


def test_global_row_numbers_are_consecutive(spark, events):
    result = ordering.numbered(
        frame(spark, SCHEMA, events), ["key", desc("time")], "place"
    )
    sorted_events = sorted(events, key=lambda event: (event[0], -event[1]))
    assert_same_rows(
        result,
        [(*event, row_number) for row_number, event in enumerate(sorted_events, 1)],
    )


def test_group_row_numbers_start_at_one_and_continue_across_slices(spark, events):
    result = ordering.with_group_row_number(
        frame(spark, SCHEMA, events), ["key"], ["time"], "place"
    )
    times_by_key = {
        key: sorted(time for event_key, time, _ in events if event_key == key)
        for key in "HABC"
    }
    expected = [
        (key, time, times_by_key[key].index(time) + 1, len(times_by_key[key]))
        for key, time, _ in events
    ]
    assert_same_rows(result.select("key", "time", "place", "group_size"), expected)


def test_running_max_propagates_across_slices(spark, events):
    trending = [
        (key, time, time + 9 * value)
        for key, time, value in sorted(events, key=lambda event: event[1])
    ]
    expected = [
        (*event, cummax)
        for event, cummax in zip(
            trending, accumulate((event[2] for event in trending), max)
        )
    ]
    assert_same_rows(
        ordering.with_running_max(
            frame(spark, SCHEMA, trending), "time", "value", "top"
        ),
        expected,
    )


@pytest.mark.parametrize("rise", [-99, 10])
def test_filter_with_previous_compares_rows_within_and_across_slices(
    spark, events, rise
):
    exceeds_threshold = col("value") - col("previous.value") > rise
    result = ordering.filter_with_previous(
        frame(spark, SCHEMA, events), "key", "time", exceeds_threshold
    )
    expected = [
        (b[0], b[1], a[1])
        for a, b in pairwise(sorted(events))
        if a[0] == b[0] and b[2] - a[2] > rise
    ]
    assert_same_rows(result.select("key", "time", "previous.time"), expected)


@pytest.mark.parametrize("distance", [1, 17, 5000])
def test_range_aggregates_cover_preceding_and_following_windows(
    spark, events, distance
):
    def values_between(key, low, high):
        return [
            value
            for event_key, time, value in events
            if event_key == key and low <= time <= high
        ]

    aggs = {"before": {"sum": total("value")}, "after": {"top": max_measure("value")}}
    expected = [
        (
            key,
            t,
            value,
            sum(values_between(key, t - distance, t - 1)),
            max(values_between(key, t + 1, t + distance), default=None),
        )
        for key, t, value in events
    ]
    assert_same_rows(
        with_range_aggregates(
            frame(spark, SCHEMA, events), ["key"], col("time"), distance, **aggs
        ),
        expected,
    )


def test_as_of_join_finds_latest_event_with_unbounded_lookback(spark, events):
    probes = [(key, time) for key in "HAZ" for time in range(-520, 900, 7)]
    events_df = frame(spark, SCHEMA, events)
    result = latest_as_of(
        frame(spark, "key string, time bigint", probes * 2),
        events_df,
        "key",
        cell_width=10,
    )
    expected = [
        (key, ts, max((t for k, t, _ in events if k == key and t <= ts), default=None))
        for key, ts in probes
    ]
    assert_same_rows(result.select("key", "time", "event.time"), expected)


def test_aggregate_over_ranges_counts_each_day_once(spark):
    days = [date(1969, 12, 10) + timedelta(days=i) for i in range(45)]
    ranges = [(start, end) for start in days for end in days] + [
        (date(1600, 1, 1), date.max)
    ]
    daily_df = frame(
        spark,
        "trade_date date, bits bigint",
        [(day, 1 << i) for i, day in enumerate(days)],
    )
    result = aggregate_over_ranges(
        daily_df,
        frame(spark, "start_date date, end_date date", ranges),
        [],
        [F.sum("bits").alias("bits")],
    )
    expected = [
        (a, b, sum(1 << i for i, day in enumerate(days) if a <= day <= b))
        for a, b in ranges
        if a <= b
    ]
    assert_same_rows(result, expected)


def test_connected_components_handle_long_chains_and_large_star_graphs(spark):
    chain = random.Random(2).sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *((999, node) for node in range(200, 300)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    expected = [
        (node, min(group))
        for group in find_connected_components(edges)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(
        component_roots(frame(spark, "one int, other int", edges)), expected
    )


@pytest.mark.parametrize(
    "name, find",
    [("correlated_peers", find_peers), ("comovement_groups", group_by_comovement)],
)
def test_tiled_industry_correlation_matches_reference_sql(
    spark, medium_dir, name, find
):
    result = find(
        spark.read.parquet(f"{medium_dir}/daily_prices.parquet"), tile_members=2
    )
    assert_same_table(result, run_sql(load_reference_sql(name), medium_dir))


def test_exhaustive_sharded_search_finds_exact_nearest_neighbours(spark):
    points = np.random.default_rng(4).standard_normal((300, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(str(i % 30), i, point.tolist(), i < 30) for i, point in enumerate(points)]
    vectors_df = spark.createDataFrame(
        rows, "owner string, item int, vector array<double>, is_query boolean"
    )
    result = find_cross_owner_neighbours(vectors_df, 3, probes=300, shard_vectors=10)
    expected = [
        (str(i), int(j))
        for i in range(30)
        for j in [
            j
            for j in np.argsort(np.linalg.norm(points - points[i], axis=1))
            if j % 30 != i
        ][:3]
    ]
    assert_same_rows(result.select("owner", "match_item"), expected)


def test_salted_lookups_distribute_hot_key_across_partitions(spark):
    df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, -1, id % 1000) AS key")
    sizes_df = df.groupBy("key").agg(count("*").alias("size"))
    salting_only_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, {**salting_only_conf, "spark.sql.shuffle.partitions": "50"}):
        for joined_df in (
            with_group_aggregates(df, "key", "id", size=count("*")),
            salted_lookup(df, sizes_df, "key", "id"),
        ):
            assert joined_df.exceptAll(df.join(sizes_df, "key")).isEmpty()
            partition_ids_df = joined_df.select(spark_partition_id().alias("task"))
            partition_sizes = [
                size for _, size in partition_ids_df.groupBy("task").count().collect()
            ]
            assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 12_000


def test_coalesce_spans_caps_span_count_and_preserves_wide_gaps():
    assert coalesce_spans([]) == [] and coalesce_spans([(9, 9), (1, 2), (3, 5)]) == [
        (1, 5),
        (9, 9),
    ]
    values = [-(10**6), *range(0, 2000, 2), 10**6]
    spans = coalesce_spans(zip(values, values))
    assert len(spans) == 32 and sum(last - first + 1 for first, last in spans) < 2002
    assert all(any(first <= value <= last for first, last in spans) for value in values)


def test_exponential_smoothing_matches_recurrence_across_batches_and_resets():
    rng = np.random.default_rng(1)
    values = rng.lognormal(size=3000)
    resets = np.arange(3000) % 1100 == 0
    steps = zip(values, resets)
    expected = list(
        accumulate(
            steps,
            lambda level, s: s[0] if s[1] else level + 0.1 * (s[0] - level),
            initial=0,
        )
    )[1:]
    smoother = ExponentialSmoother(0.1)
    actual = [
        smoother(values[batch], resets[batch])
        for batch in (slice(1), slice(1, 1500), slice(1500, None))
    ]
    assert np.concatenate(actual) == pytest.approx(expected, rel=1e-12)
