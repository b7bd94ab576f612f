"""Window helpers for identifying runs of consecutive rows (gaps and islands)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import count_if, lag, row_number


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Frame an ordered window from its first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def changes(value: Column, window: WindowSpec) -> Column:
    """Return whether `value` differs from the previous row's, using a null-safe comparison."""
    return ~value.eqNullSafe(lag(value).over(window))


def with_run_no(
    df: DataFrame, window: WindowSpec, is_run_start: Column, output_col: str = "run_no"
) -> DataFrame:
    """Add a 1-based run number per window partition. Runs start at the first row and where `is_run_start` is true."""
    flagged_df = df.withColumn(
        output_col, (row_number().over(window) == 1) | is_run_start
    )
    return flagged_df.withColumn(
        output_col, count_if(output_col).over(cumulative_window(window))
    )
