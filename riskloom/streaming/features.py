"""Compute customer features from a stream using fixed-size state rows.

A stream allows one aggregation, and Spark's ``mode`` would keep all of a customer's categories in
one state row. Instead, each category has its own counter. Counts only increase, so the overall mode
is the highest-count candidate among the top changed categories of each micro-batch, and no batch
needs to read the unchanged counters.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, max_by, posexplode, when

from riskloom.functions.times import elapsed_days
from riskloom.operators.cleaning import drop_incomplete, require_columns
from riskloom.operators.customers import (
    extract_mode_category,
    mode_aggregate,
    money_aggregates,
)
from riskloom.schema import CATEGORY_COLUMNS, NUMERIC_FEATURES, TRAINING_INPUTS
from riskloom.storage.keyed_table import KeyedTable

_AGGREGATE_COLUMNS = ("uses", *NUMERIC_FEATURES, "active_days")


@dataclass(frozen=True)
class FeatureTable:
    """A table with one row per customer that stores each categorical mode with its count."""

    stored: KeyedTable

    def read(self) -> DataFrame:
        return drop_category_counts(self.stored.read())


def compute_running_aggregates(transactions_df: DataFrame) -> DataFrame:
    """Aggregate transactions by customer and category value, plus a totals row per customer."""
    complete_df = drop_incomplete(require_columns(transactions_df, TRAINING_INPUTS))
    categories = posexplode(array(*CATEGORY_COLUMNS, lit(None)))
    active_days = elapsed_days(F.min("start_time"), F.max("start_time")).alias(
        "active_days"
    )
    return (
        complete_df.select("*", categories.alias("column_no", "category_value"))
        .groupBy("customer_id", "column_no", "category_value")
        .agg(count("*").alias("uses"), *money_aggregates(), active_days)
    )


def customer_updates(changed_aggregates_df: DataFrame) -> DataFrame:
    """Return each changed customer's new totals and most frequent changed categories."""
    is_total = col("column_no") == len(CATEGORY_COLUMNS)
    return changed_aggregates_df.groupBy("customer_id").agg(
        *(F.max(when(is_total, col(name))).alias(name) for name in _AGGREGATE_COLUMNS),
        *(
            mode_aggregate(index).alias(name)
            for index, name in enumerate(CATEGORY_COLUMNS)
        ),
    )


def merge_updates(updates_df: DataFrame) -> DataFrame:
    """Merge :func:`customer_updates` rows into one per customer. Duplicates have no effect."""
    return updates_df.groupBy("customer_id").agg(
        *(max_by(name, "uses").alias(name) for name in _AGGREGATE_COLUMNS),
        *(F.min(name).alias(name) for name in CATEGORY_COLUMNS),
    )


def drop_category_counts(stored_df: DataFrame) -> DataFrame:
    """Drop the stored counts to match the output columns of ``build_customer_features``."""
    mode_columns = [
        extract_mode_category(col(name)).alias(name) for name in CATEGORY_COLUMNS
    ]
    return stored_df.select(
        "customer_id", *NUMERIC_FEATURES, *mode_columns, "active_days"
    )
