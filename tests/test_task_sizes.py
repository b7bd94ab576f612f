"""Tests that row-expanding transformations scale task count, rather than task size, with the input."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import physical_plan
from wickline.plans.charts import resample
from wickline.plans.requests import rank_gainers_per_range
from wickline.plans.signals import find_breakouts
from wickline.session import get_parallelism


def history(spark: SparkSession, num_tickers: int, num_days: int) -> DataFrame:
    return spark.range(num_tickers * num_days).selectExpr(
        "id AS row_id",
        f"timestamp_seconds(id % {num_days} * 86400) AS trade_ts",
        *[
            f"string(id DIV {num_days}) AS {name}"
            for name in ("ticker", "company_name")
        ],
        *[
            f"double(id + 1) AS {name}_price"
            for name in ("open", "high", "low", "close")
        ],
        "id AS volume",
    )


def count_ticker_partitions(df: DataFrame) -> int:
    """Return the largest explicit partition count by ticker, which AQE cannot coalesce, or 1 if there is none."""
    return max(
        map(
            int,
            re.findall(r"ticker#[^)]*, (\d+)\), REPARTITION_BY_NUM", physical_plan(df)),
        ),
        default=1,
    )


@pytest.mark.parametrize("plan", [find_breakouts, resample])
def test_partition_count_scales_linearly_with_bar_count(spark, plan):
    small, large = (
        count_ticker_partitions(plan(history(spark, n * get_parallelism(spark), 1000)))
        for n in (400, 800)
    )
    assert large == 2 * small


def test_partition_count_grows_with_requested_ranges(spark):
    def make_requests_df(count: int) -> DataFrame:
        return spark.range(count).selectExpr(
            "'gainers' AS panel",
            "date_from_unix_date(int(-(id % 16))) AS start_date",
            "date_from_unix_date(int(id DIV 16)) AS end_date",
        )

    prices_df = history(spark, 4000 * get_parallelism(spark), 1)
    small, large = (
        count_ticker_partitions(rank_gainers_per_range(make_requests_df(n), prices_df))
        for n in (64, 256)
    )
    assert large >= 2 * small
