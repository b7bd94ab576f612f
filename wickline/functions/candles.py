"""Column expressions for validating and classifying OHLC candle prices."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, when

from wickline.functions.columns import ColumnOrName, as_column
from wickline.functions.numbers import finite

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
CANDLE_COLUMNS = (*PRICE_COLUMNS, "volume")


def finite_candle_columns() -> list[Column]:
    """Return the OHLCV columns, with NaN and infinite prices replaced by null."""
    return [*(finite(name).alias(name) for name in PRICE_COLUMNS), col("volume")]


def any_price_matches(predicate: Callable[[Column], Column]) -> Column:
    """Check whether any OHLC price satisfies `predicate`."""
    return reduce(or_, (predicate(col(name)) for name in PRICE_COLUMNS))


def is_inconsistent_candle() -> Column:
    """Check whether the high is below, or the low is above, any other price in the candle."""
    return (col("high_price") < greatest(*PRICE_COLUMNS)) | (
        col("low_price") > least(*PRICE_COLUMNS)
    )


def classify_move(percent: ColumnOrName) -> Column:
    """Return 'spike' for a positive percent change and 'crash' otherwise."""
    return when(as_column(percent) > 0, "spike").otherwise("crash")
