"""Numeric parsing, and arithmetic that returns null for undefined results."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    pmod,
    substring_index,
    try_divide,
    when,
)

from wickline.functions.columns import ColumnOrName, as_column

# Spark's cast also accepts "NaN", "Infinity", "1.5d" and hexadecimal floats, none of which is a valid price.
_MANTISSA = r"^[+-]?(\d+\.?\d*|\.\d+)"
_DECIMAL_NUMBER = _MANTISSA + r"([eE][+-]?\d+)?\z"
_WITH_EXPONENT = _MANTISSA + r"[eE][+-]?\d{1,3}\z"
_INTEGER = r"^[+-]?\d+\z"
_WITH_ZERO_FRACTION = r"^[+-]?\d+\.0*\z"


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a double is neither NaN nor infinite. Spark orders NaN above infinity, so a range check suffices."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Check whether a double is finite and greater than zero."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), as_column(value))


def positive(value: ColumnOrName) -> Column:
    """Return the value if it is finite and greater than zero, otherwise null."""
    return when(is_positive(value), as_column(value))


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a string in decimal notation as a finite double, returning null for invalid input."""
    text = as_column(text)
    return finite(when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double")))


def whole_number(text: ColumnOrName) -> Column:
    """Parse a string as a bigint without precision loss, or return null. Accepts forms like "10.0" and "1e3"."""
    text = as_column(text)
    decimal_value = text.try_cast("decimal(38,19)")
    integer_value = decimal_value.try_cast("bigint")
    return (
        when(text.rlike(_INTEGER), text.try_cast("bigint"))
        .when(
            text.rlike(_WITH_ZERO_FRACTION),
            substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(
            text.rlike(_WITH_EXPONENT)
            & (decimal_value == integer_value)
            & (text.try_cast("double") == integer_value),
            integer_value,
        )
    )


def percent_change(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the percent change from `start` to `end`; null if either is null or `start` is zero."""
    start, end = as_column(start), as_column(end)
    return try_divide(end - start, start) * 100


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning zero if there are none."""
    return coalesce(F.sum(value), lit(0))


def has_variation(value: ColumnOrName) -> Column:
    """Check whether the values in a group differ, avoiding the floating-point error of a computed variance."""
    return F.min(value) < F.max(value)


def floor_divide(value: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division by a positive divisor, rounding towards negative infinity."""
    value, divisor = as_column(value), lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    return (
        when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )
