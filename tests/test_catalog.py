"""Tests comparing each named query with its reference SQL on realistic, edge-case and empty tables."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_same_table, physical_plan, run_sql
from wickline.catalog import all_queries, load_reference_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if load_reference_sql(name)]

EMPTY_INPUT_RESULTS = {
    "date_bounds": [(None, None, None, 0)],
    "approx_active_tickers": [("all", None, 0, 0)],
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during a test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan)
    return plans


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_realistic_tables(spark, medium_dir, name):
    expected = run_sql(load_reference_sql(name), medium_dir)
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, medium_dir), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_case_tables(
    spark, many_partitions, awkward_dir, name
):
    expected = run_sql(load_reference_sql(name), awkward_dir)
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables_and_avoids_unscalable_operators(
    spark, empty_dir, written_plans, name
):
    result = QUERIES[name](spark, empty_dir)
    plans = "".join([*written_plans, physical_plan(result)])
    assert result.collect() == EMPTY_INPUT_RESULTS.get(name, [])
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plans] == []


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []
