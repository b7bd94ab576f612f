"""Tests that results are unchanged when Spark recomputes lost shuffle output, as after an executor failure."""

from pathlib import Path

import pytest

from tests.comparing import assert_same_rows
from wickline.catalog import all_queries
from wickline.sources.tables import LIVE_TICKS
from wickline.streaming.sequence import find_tick_spikes

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module", autouse=True)
def session_is_used_up(spark):
    """Stop the session on teardown: Spark marks the only local executor as lost, so later tests cannot use it."""
    yield
    spark.stop()


def assert_recovers_from_shuffle_loss(df, local_dir: Path) -> None:
    """Collect a DataFrame, delete every second shuffle file it wrote, and assert that a rerun returns the same rows."""
    existing_files = set(local_dir.rglob("shuffle_*.data"))
    expected = df.collect()
    files_to_delete = sorted(
        set(local_dir.rglob("shuffle_*.data")) - existing_files,
        key=lambda file: file.name,
    )[::2]
    for file in files_to_delete:
        file.unlink()
    assert files_to_delete and expected
    assert_same_rows(df.collect(), expected)


def test_range_slices_are_deterministic_on_recomputation(spark, awkward_dir, local_dir):
    ticks_df = LIVE_TICKS.read(spark, awkward_dir).filter(
        "close_price BETWEEN 1 AND 9999"
    )
    ticks_df = ticks_df.selectExpr(
        "ticker", "tick_id", "msg_ts", "DATE '2024-01-02' AS day", "close_price"
    ).distinct()
    assert_recovers_from_shuffle_loss(
        find_tick_spikes(ticks_df, ticks_df.limit(0), percent=10), local_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "late_tick_audit",
        "sector_price_drivers",
        "smoothed_momentum",
        "correlated_peers",
    ],
)
def test_query_returns_same_rows_after_shuffle_loss(
    spark, awkward_dir, local_dir, name
):
    assert_recovers_from_shuffle_loss(
        all_queries()[name](spark, awkward_dir), local_dir
    )
