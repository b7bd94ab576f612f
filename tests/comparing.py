"""Helpers for comparing Spark results with the equivalent SQL run in DuckDB."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "**" / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: DataFrame | list, expected: list) -> None:
    """Assert that rows match as tuples, ignoring row order and floating-point rounding error."""
    if isinstance(actual, DataFrame):
        actual = _to_tuples(actual.toArrow())
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def physical_plan(df: DataFrame) -> str:
    """Return the formatted `explain` output as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_key(row: tuple) -> tuple:
    """Order by non-float values first, so that rounding error cannot pair up the wrong rows."""
    normalized = [
        str(value.timestamp()) if hasattr(value, "timestamp") else value
        for value in row
    ]
    exact_values = [str(value) for value in normalized if not isinstance(value, float)]
    return (
        exact_values,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return found == wanted
