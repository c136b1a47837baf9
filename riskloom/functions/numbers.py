"""Numeric parsing, and safe arithmetic that returns null instead of NaN or an error."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    covar_pop,
    greatest,
    lit,
    split,
    try_divide,
    when,
)

# Spark's cast also accepts Java literals such as '15d' and '0x1p3', so validate the format first.
_DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?[0-9]{1,18} *\z"

# Relative floating-point tolerances for a long sum and for a few arithmetic operations.
_SUM_NOISE, _ROUNDING_NOISE = 1e-12, 1e-14


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and space padding; null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def is_integer(text: Column) -> Column:
    """Check whether the text is an integer of at most 18 digits, which always fits a bigint."""
    return text.rlike(_INTEGER_PATTERN)


def parse_flag(text: Column) -> Column:
    """Parse exactly "0" or "1" as an integer. Return null for any other text."""
    return when(text == "0", 0).when(text == "1", 1)


def double(value: float | None) -> Column:
    """Create a literal of type double, even when the value is ``None``."""
    return lit(value).cast("double")


def double_array_lit(values: Iterable[float]) -> Column:
    """Create a double array from one string literal, which is far cheaper than one per value."""
    return split(lit(",".join(repr(float(v)) for v in values)), ",").cast(
        "array<double>"
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(column: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def snap_to_limit(total: Column, limit: float) -> Column:
    """Return ``limit`` if ``total`` is within summation-order error of it, otherwise ``total``."""
    return when(
        F.abs(total - limit) < _SUM_NOISE * abs(limit), double(limit)
    ).otherwise(total)


def sum_squared_deviations(value: Column, weight: Column) -> Column:
    """Aggregate function: return the weighted sum of squared deviations from the weighted mean.

    Uses Spark's single-pass covariance to avoid the catastrophic cancellation of a naive sum of
    squares.
    """
    mean = try_divide(F.sum(value * weight), F.sum(weight))
    mean_squared_dev = covar_pop(value * weight, value) - mean * covar_pop(
        weight, value
    )
    return F.abs(mean_squared_dev) * count(value)


def has_variation(column: Column | str) -> Column:
    """Aggregate function: check whether the values differ by more than rounding error.

    Variance is unreliable for this: it is often slightly above 0 for a constant column, and
    dividing by it would amplify rounding error into a spurious signal.
    """
    low = F.min(column).cast("double")
    high = F.max(column).cast("double")
    return high - low > _ROUNDING_NOISE * greatest(F.abs(low), F.abs(high))
