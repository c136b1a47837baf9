"""Exact and approximate quantiles of whole columns.

Spark's exact ``percentile`` gathers every distinct value of a column in one task. This module
counts and ranks the distinct values in a distributed DataFrame and collects only the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    percentile_approx,
    when,
)

from riskloom.operators.ranking import with_running_totals
from riskloom.operators.reshape import aggregate_to_rows, value_counts

QUARTILES = (0.25, 0.5, 0.75)


def numeric_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric columns of any type to double and return their value counts."""
    return value_counts(
        df.select(*(col(name).cast("double") for name in columns)), columns
    )


def quantile(fraction: float) -> Column:
    """Return an aggregate for the linearly interpolated quantile of ranked value counts."""
    position = (col("row_count_total") - 1) * fraction
    first_position = col("row_count_before")
    value = col("value")
    lower = F.max(when(first_position <= floor(position), value))
    upper = F.max(when(first_position <= ceil(position), value))
    return lower + (upper - lower) * F.max(position % 1)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute each column's quantiles in one scan; all are ``None`` if it is empty or all null."""
    return quantiles_from_counts(numeric_value_counts(df, columns), columns, fractions)


def quantiles_from_counts(
    counts: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles from :func:`numeric_value_counts`.

    Only values near a target position are ranked.
    """
    positions = array(
        *((col("row_count_total") - 1) * fraction for fraction in fractions)
    )
    start = col("row_count_before")
    row_count = col("row_count")
    is_near_target = exists(
        positions, lambda pos: pos.between(start - 1, start + row_count)
    )
    ranked_df = with_running_totals(
        counts, ["column_name"], ["value"], ["row_count"], needed=is_near_target
    )
    quantiles_by_column = dict(
        ranked_df.groupBy("column_name").agg(array(*map(quantile, fractions))).collect()
    )
    return {
        name: quantiles_by_column.get(name, [None] * len(fractions)) for name in columns
    }


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return the ``value_count`` and an array of quantile ``estimates`` per ``column_name``.

    An estimate's rank is off by at most ``rank_error`` times the count. Fixed-size sketches are
    built in a single scan, without shuffling the values.
    """
    accuracy = round(1 / rank_error)
    return aggregate_to_rows(
        df,
        (
            {
                "column_name": name,
                "value_count": count(name),
                "estimates": percentile_approx(
                    col(name).cast("double"), fractions, accuracy
                ),
            }
            for name in columns
        ),
    )
