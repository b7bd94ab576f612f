"""Aggregate expressions for least-squares regression."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import avg, covar_pop, try_divide, var_pop, when

from wickline.functions.numbers import has_variation


class LinearFit(NamedTuple):
    """The coefficients and R-squared of a linear regression."""

    slope: Column
    intercept: Column
    r_squared: Column


def fit_linear_regression(y: Column, x: Column) -> LinearFit:
    """Build aggregate expressions for the least-squares regression of non-null y on x.

    All results are null if x is constant. If only y is constant, the slope is exactly 0 and r_squared is null.
    """
    covariance = covar_pop(y, x)
    slope = when(
        has_variation(x),
        when(has_variation(y), try_divide(covariance, var_pop(x))).otherwise(0.0),
    )
    r_squared = when(has_variation(y), slope * try_divide(covariance, var_pop(y)))
    return LinearFit(slope, avg(y) - slope * avg(x), r_squared)
