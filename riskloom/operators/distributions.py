"""Histogram bin counts and kernel density estimates."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.functions.numbers import sum_squared_deviations
from riskloom.operators.quantiles import numeric_value_counts
from riskloom.operators.reshape import create_literal_df, unpivot_columns
from riskloom.storage.scratch import materialize

_DENSITY_SCHEMA = "point_no int, grid_value double, density double, curve_height double"
_NEGLIGIBLE_DENSITY = 1e-100
# Beyond this many bandwidths, a Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int, weight: Column | int = 1
) -> DataFrame:
    """Count rows in equal-width bins spanning each column's range, including empty bins.

    A value on an inner edge belongs to the upper bin. A constant column's range is padded by 0.5
    on each side, and an empty or all-null column has no bins. Rows are weighted by ``weight``.
    """
    ranges = _compute_value_ranges(df, columns)
    bin_indices = [
        _bin_index(name, ranges.get(name), bins).alias(name) for name in columns
    ]
    counts = (
        unpivot_columns(
            df.select(*bin_indices, lit(weight).alias("_weight")), columns, ["_weight"]
        )
        .groupBy("column_name", col("value").alias("bin_no"))
        .agg(F.sum("_weight").alias("row_count"))
    )

    def bin_edge(bin_no: Column) -> Column:
        return col("low") + bin_no * (col("high") - col("low")) / bins

    all_bins = create_literal_df(
        df.sparkSession,
        [(name, *value_range) for name, value_range in ranges.items()],
        "column_name string, low double, high double",
    ).withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1))))
    # Safe to broadcast: the counts have at most one row per column and bin.
    return all_bins.join(broadcast(counts), ["column_name", "bin_no"], "left").select(
        "column_name",
        "bin_no",
        bin_edge(col("bin_no")).alias("lower_edge"),
        bin_edge(col("bin_no") + 1).alias("upper_edge"),
        zeroifnull("row_count").alias("row_count"),
    )


def density_curve(
    df: DataFrame, column: str, bins: int, num_points: int = 200
) -> DataFrame:
    """Compute the exact Gaussian kernel density estimate on an evenly spaced grid.

    The bandwidth follows Scott's rule. ``curve_height`` scales the density to a histogram with
    ``bins`` bins. Each distinct value is evaluated once, and only at grid points within the kernel
    cutoff. The result is empty if the column has fewer than two distinct values.
    """
    return density_from_counts(
        materialize(numeric_value_counts(df, [column])), bins, num_points
    )


def density_from_counts(
    counts: DataFrame, bins: int, num_points: int = 200
) -> DataFrame:
    """Compute :func:`density_curve` from the materialized ``row_count`` of each ``value``."""
    value = col("value")
    row_count = col("row_count")
    count, low, high, sum_of_squares = counts.agg(
        F.sum(row_count),
        F.min(value),
        F.max(value),
        sum_squared_deviations(value, row_count),
    ).first()
    if low == high:
        return create_literal_df(counts.sparkSession, [], _DENSITY_SCHEMA)

    bandwidth = math.sqrt(sum_of_squares / (count - 1)) * count ** (-1 / 5)
    step = (high - low) / (num_points - 1)
    kernel_radius = min(_KERNEL_CUTOFF * bandwidth / step, num_points)
    kernel_center = (value - low) / step
    grid_indices = sequence(
        greatest(floor(kernel_center - kernel_radius), lit(0)),
        least(ceil(kernel_center + kernel_radius), lit(num_points - 1)),
    )
    grid_value = low + col("point_no") * (high - low) / (num_points - 1)
    distance = (grid_value - value) / bandwidth
    mass = (row_count * exp(-distance * distance / 2)).alias("mass")
    masses = counts.withColumn("point_no", explode(grid_indices)).select(
        "point_no", mass
    )
    grid = counts.sparkSession.range(num_points, numPartitions=1).select("id", lit(0.0))
    estimate = F.sum("mass") / (count * bandwidth * math.sqrt(2 * math.pi))
    return (
        masses.union(grid)
        .groupBy("point_no")
        .agg(
            when(estimate < _NEGLIGIBLE_DENSITY, 0.0)
            .otherwise(estimate)
            .alias("density")
        )
        .select(
            col("point_no").cast("int"),
            grid_value.alias("grid_value"),
            "density",
            (col("density") * count * (high - low) / bins).alias("curve_height"),
        )
    )


def _compute_value_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    bounds = df.agg(*(array(F.min(name), F.max(name)) for name in columns)).first()
    ranges = {}
    for name, (low, high) in zip(columns, bounds):
        if low is not None:
            margin = 0.5 if low == high else 0.0
            ranges[name] = (float(low) - margin, float(high) + margin)
    return ranges


def _bin_index(
    column: str, value_range: tuple[float, float] | None, bins: int
) -> Column:
    if value_range is None:
        return lit(None).cast("int")
    low, high = value_range
    index = floor(try_divide((col(column) - low) * bins, lit(high - low)))
    return when(isnotnull(column), least(index, lit(bins - 1)).cast("int"))
