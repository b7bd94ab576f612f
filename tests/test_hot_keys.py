"""Tests that skewed joins too large to broadcast split a hot key across tasks without losing rows."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from tests.building import at, candle_json, frame, settings, tick, make_tick_df
from wickline.plans.signals import find_flash_crashes
from wickline.sources.landed import parse_landed_ticks
from wickline.sources.tables import LANDED_LINES

ROWS = 60_000


@pytest.fixture
def nothing_is_small(spark) -> Iterator[None]:
    """Disable auto-broadcast and lower the AQE size thresholds to simulate large data. The skew factor is unchanged."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, conf):
        yield


def executed_joins(df: DataFrame) -> list[str]:
    """Return the join operators in the final executed plan. The DataFrame must already have been collected."""
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    return [line for line in plan.splitlines() if "Join" in line]


def test_parse_landed_ticks_uses_skew_join_for_large_file(spark, nothing_is_small):
    file_names = ["giant.json" if n % 3 == 0 else f"{n}.json" for n in range(ROWS)]
    lines = [
        (n, name, at(0), candle_json("2024-01-02", "A", n))
        for n, name in enumerate(file_names)
    ]
    ticks = parse_landed_ticks(
        frame(spark, LANDED_LINES.schema, [*lines, (-1, "1.json", at(0), "{")])
    ).select("line_id")
    assert sorted(row.line_id for row in ticks.collect()) == [
        n for n in range(len(lines)) if n != 1
    ]
    assert ["skew=true" in join for join in executed_joins(ticks)] == [True]


def test_find_flash_crashes_uses_skew_join_for_hot_ticker_day(spark, nothing_is_small):
    crash_id = 3000
    rows = [
        tick(
            n, n / 10, "HOT" if n % 3 == 0 else f"T{n}", 5.0 if n == crash_id else 10.0
        )
        for n in range(ROWS)
    ]
    crashes = find_flash_crashes(make_tick_df(spark, rows))
    assert [(row.tick_id, row.drop_pct) for row in crashes.collect()] == [
        (crash_id, 50.0)
    ]
    semi_joins = [join for join in executed_joins(crashes) if "LeftSemi" in join]
    assert semi_joins and all("skew=true" in join for join in semi_joins)
