"""Interquartile range (IQR) outlier detection, box plot statistics and outlier fraud rates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lpad,
    try_divide,
    when,
)

from riskloom.functions.numbers import double
from riskloom.functions.times import utc_hour
from riskloom.operators.quantiles import QUARTILES, approx_quantiles, exact_quantiles
from riskloom.operators.reshape import aggregate_to_rows, unpivot_columns
from riskloom.schema import DIMENSION_COLUMNS
from riskloom.storage.scratch import materialize

IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Quartiles:
    """A column's quartiles, which are ``None`` if it has no non-null values."""

    q1: float | None
    q2: float | None
    q3: float | None

    @property
    def lower_fence(self) -> float | None:
        return (
            None if self.q1 is None else self.q1 - IQR_MULTIPLIER * (self.q3 - self.q1)
        )

    @property
    def upper_fence(self) -> float | None:
        return (
            None if self.q1 is None else self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1)
        )

    def is_outlier(self, column: str) -> Column:
        """Check whether a value lies strictly outside the IQR fences. Null values yield null."""
        value = col(column)
        return (value < double(self.lower_fence)) | (value > double(self.upper_fence))


def exact_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    """Compute the exact, linearly interpolated quartiles of each column."""
    quantiles_by_column = exact_quantiles(df, columns, QUARTILES)
    return {name: Quartiles(*values) for name, values in quantiles_by_column.items()}


def approx_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    """Estimate each column's quartiles, accepting a small rank error to avoid a shuffle."""
    rows = approx_quantiles(df, columns, QUARTILES).collect()
    return {row.column_name: Quartiles(*(row.estimates or [None] * 3)) for row in rows}


def outlier_summary(df: DataFrame, quartiles: Mapping[str, Quartiles]) -> DataFrame:
    """Return each column's IQR fences, outlier count and outlier share of all rows."""
    return aggregate_to_rows(
        df, (_outlier_aggregates(name, q) for name, q in quartiles.items())
    )


def box_stats(df: DataFrame, column: str, quartiles: Quartiles) -> DataFrame:
    """Return quartiles, whiskers (the furthest values within the fences) and outlier counts."""
    return aggregate_to_rows(df, [_box_plot_aggregates(column, quartiles)])


def fraud_rates(transactions: DataFrame, amount_quartiles: Quartiles) -> DataFrame:
    """Compute the fraud rate overall and among amount outliers, ignoring unknown results."""
    return aggregate_to_rows(transactions, [_fraud_aggregates(amount_quartiles)])


def build_amount_reports(
    transactions: DataFrame, quartiles: Quartiles
) -> list[DataFrame]:
    """Compute :func:`box_stats`, :func:`outlier_summary` and :func:`fraud_rates` in one pass."""
    box_aggs = _box_plot_aggregates("amount", quartiles)
    outlier_aggs = _outlier_aggregates("amount", quartiles)
    fraud_aggs = _fraud_aggregates(quartiles)
    stats = materialize(
        aggregate_to_rows(transactions, [box_aggs | outlier_aggs | fraud_aggs])
    )
    return [stats.select(*aggs) for aggs in (box_aggs, outlier_aggs, fraud_aggs)]


def fraud_rates_by_group(
    transactions: DataFrame, amount_quartiles: Quartiles
) -> DataFrame:
    """Summarize outliers and fraud rates by category, channel, country and UTC hour in one pass."""
    flagged_df = transactions.withColumns(
        {
            "is_outlier": amount_quartiles.is_outlier("amount"),
            "hour": lpad(utc_hour(col("start_time")).cast("string"), 2, "0"),
        }
    )
    return (
        unpivot_columns(
            flagged_df,
            [*DIMENSION_COLUMNS, "hour"],
            keep=["is_outlier", "fraud_result"],
        )
        .groupBy(
            col("column_name").alias("dimension"), col("value").alias("group_value")
        )
        .agg(
            count("*").alias("row_count"),
            count_if("is_outlier").alias("outlier_count"),
            avg("fraud_result").alias("fraud_rate"),
            avg(when(col("is_outlier"), col("fraud_result"))).alias(
                "outlier_fraud_rate"
            ),
        )
    )


def _outlier_aggregates(column: str, quartiles: Quartiles) -> dict:
    outlier_count = count_if(quartiles.is_outlier(column))
    return {
        "column_name": column,
        "value_count": count(column),
        "q1": double(quartiles.q1),
        "q3": double(quartiles.q3),
        "lower_fence": double(quartiles.lower_fence),
        "upper_fence": double(quartiles.upper_fence),
        "outlier_count": outlier_count,
        "total_rows": count("*"),
        "outlier_share": try_divide(outlier_count, count("*")),
    }


def _box_plot_aggregates(column: str, quartiles: Quartiles) -> dict:
    value = col(column)
    q1 = double(quartiles.q1)
    q3 = double(quartiles.q3)
    lower = double(quartiles.lower_fence)
    upper = double(quartiles.upper_fence)
    return {
        "q1": q1,
        "q2": double(quartiles.q2),
        "q3": q3,
        "lower_whisker": least(F.min(when(value >= lower, value)), q1),
        "upper_whisker": greatest(F.max(when(value <= upper, value)), q3),
        "below_count": count_if(value < lower),
        "above_count": count_if(value > upper),
    }


def _fraud_aggregates(amount_quartiles: Quartiles) -> dict:
    outlier_fraud_result = when(
        amount_quartiles.is_outlier("amount"), col("fraud_result")
    )
    return {
        "known_rows": count("fraud_result"),
        "fraud_rate": avg("fraud_result"),
        "known_outlier_rows": count(outlier_fraud_result),
        "outlier_fraud_rate": avg(outlier_fraud_result),
    }
