"""Aggregate expressions for regression metrics and correlation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)


def _is_non_constant(values: Column) -> Column:
    """Check whether a column varies. Avoids variance, which rounding error can make non-zero."""
    return F.min(values) < F.max(values)


def _mean_squared_error(actual: Column, predicted: Column) -> Column:
    error = predicted - actual
    return avg(error * error)


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error, or null for empty input."""
    return sqrt(_mean_squared_error(actual, predicted))


def r_squared(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination, which can be negative.

    The result is null for fewer than two rows. If `actual` is constant, it is 1 for a perfect fit
    and 0 otherwise.
    """
    mse = _mean_squared_error(actual, predicted)
    return when(_is_non_constant(actual), 1 - try_divide(mse, var_pop(actual))).when(
        count(actual) >= 2, (mse == 0).cast("double")
    )


def pearson_correlation(left: Column, right: Column) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(
        _is_non_constant(left) & _is_non_constant(right),
        try_divide(covar_pop(left, right), stddev_product),
    )
