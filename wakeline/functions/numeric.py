"""Numeric helpers for dirty data. NaN is treated as missing; infinities are treated as values."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that it doesn't propagate through sums."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity.

    The range comparison supports Parquet predicate pushdown.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def is_positive(value: Column | str) -> Column:
    """Check that the value is finite and greater than zero."""
    value = as_column(value)
    return (value > 0.0) & (value < math.inf)


def is_non_negative(value: Column | str) -> Column:
    """Check that the value is finite and at least zero."""
    value = as_column(value)
    return (value >= 0.0) & (value < math.inf)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without raising: x/0 returns infinity with the sign of x; 0/0 and NaN return null."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    by_zero = numerator * math.inf
    return nan_to_null(
        F.when(denominator == 0, by_zero).otherwise(
            F.try_divide(numerator, denominator)
        )
    )


def clip(value: Column, limit: float) -> Column:
    """Clamp the value to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]
