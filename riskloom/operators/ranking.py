"""Running totals over groups too large for one task, used for quantiles, ranks and AUC."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, spark_partition_id

from riskloom.storage.scratch import materialize

ROWS_PER_RANGE = 200_000
_MAX_RANGES = 50_000


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    weight_cols: Sequence[str],
    needed: Column | None = None,
) -> DataFrame:
    """Add ``<weight>_before`` (the sum over preceding rows) and ``<weight>_total`` per group.

    A window processes each group in one task, so a plain window is only used for up to
    ``ROWS_PER_RANGE`` rows. Larger tables are range-partitioned by the sort order. Each range is
    summed independently, then offset by the totals of the preceding ranges. The ``needed``
    predicate prunes ranges before ranking; it is evaluated on one row of summed weights per range.

    ``group_cols`` must not contain nulls, and ``order`` must be unique within a group.
    """
    input_df = materialize(df)
    range_count = min(math.ceil(input_df.count() / ROWS_PER_RANGE), _MAX_RANGES)
    if range_count <= 1:
        return _with_window_totals(input_df, group_cols, order, weight_cols)

    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    partitioned_df = materialize(
        input_df.repartitionByRange(range_count, *group_cols, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_key = [*group_cols, "_range"]
    range_totals = partitioned_df.groupBy(*range_key).agg(
        *(F.sum(w).alias(w) for w in weight_cols)
    )
    offsets = _with_window_totals(range_totals, group_cols, ["_range"], weight_cols)
    if needed is not None:
        offsets = materialize(offsets.filter(needed))
        range_ids = [
            range_id for (range_id,) in offsets.select("_range").distinct().collect()
        ]
        partitioned_df = partitioned_df.filter(col("_range").isin(range_ids))
    running_totals = {
        f"{w}_before": col(f"{w}_before") + _before(w, range_key, order)
        for w in weight_cols
    }
    return (
        partitioned_df.join(offsets.drop(*weight_cols), range_key)
        .withColumns(running_totals)
        .drop("_range")
    )


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    only: Sequence[int] | None = None,
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group.

    The constraints of :func:`with_running_totals` apply. If ``only`` is given, the result is
    filtered to those positions.
    """
    start, predicate = col("_one_before"), None
    if only is not None:
        positions = lit([*only]).cast("array<bigint>")
        predicate = exists(
            positions, lambda pos: pos.between(start, start + col("_one") - 1)
        )
    ranked_df = with_running_totals(
        df.withColumn("_one", lit(1)), group_cols, order, ["_one"], predicate
    )
    if predicate is not None:
        ranked_df = ranked_df.filter(predicate)
    return ranked_df.select(*df.columns, start.alias("position"))


def _with_window_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    weight_cols: Sequence[str],
) -> DataFrame:
    running_totals = {f"{w}_before": _before(w, group_cols, order) for w in weight_cols}
    totals = {
        f"{w}_total": F.sum(w).over(Window.partitionBy(*group_cols))
        for w in weight_cols
    }
    return df.withColumns(running_totals | totals)


def _before(weight_col: str, group_cols: Sequence[str], order: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight_col).over(window) - col(weight_col)
