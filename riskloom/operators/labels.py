"""Customer risk labels from a recency, frequency and monetary (RFM) proxy or observed defaults."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lead,
    row_number,
    sequence,
    try_divide,
    when,
)

from riskloom.functions.numbers import snap_to_limit, sum_or_zero
from riskloom.functions.times import elapsed_days, timestamp_lit
from riskloom.operators.cleaning import require_columns
from riskloom.operators.reshape import aggregate_to_rows
from riskloom.schema import LABEL, LABEL_INPUTS

DEFAULT_RATE_THRESHOLD = 0.5


@dataclass(frozen=True)
class RiskRule:
    """RFM rule used as a proxy for default when no observed outcome is available.

    A customer is high-risk if they have been inactive for more than ``recency_limit`` days at
    ``as_of``, made fewer than ``frequency_limit`` payments, or spent more than ``monetary_limit``.
    """

    as_of: datetime = field(default_factory=lambda: datetime.now(UTC))
    recency_limit: int = 90
    frequency_limit: int = 5
    monetary_limit: float = 1000

    def monetary(self) -> Column:
        """Return the total for labels and output, snapped to the limit if within rounding error."""
        return snap_to_limit(col("monetary"), self.monetary_limit)

    def triggers(self) -> dict[str, Column]:
        """Return the high-risk conditions on ``recency``, ``frequency`` and ``monetary``."""
        return {
            "by_recency": col("recency") > self.recency_limit,
            "by_frequency": col("frequency") < self.frequency_limit,
            "by_monetary": self.monetary() > self.monetary_limit,
        }

    def label(self) -> Column:
        """Return the label expression: 1 if any condition holds, else 0."""
        is_inactive, is_infrequent, is_high_spend = self.triggers().values()
        return (is_inactive | is_infrequent | is_high_spend).cast("int")

    def apply(self, activity: DataFrame) -> DataFrame:
        """Add ``recency`` and the label to a table of :func:`activity_aggregates`."""
        recency = elapsed_days(col("last_time"), timestamp_lit(self.as_of))
        rfm_df = activity.withColumns({"recency": recency, "monetary": self.monetary()})
        return rfm_df.withColumn(LABEL, self.label())


def activity_aggregates() -> list[Column]:
    """Return the per-customer aggregate expressions required by a :class:`RiskRule`."""
    return [
        F.max("start_time").alias("last_time"),
        count("amount").alias("frequency"),
        sum_or_zero("amount").alias("monetary"),
    ]


def aggregate_customer_activity(
    transactions: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute :func:`activity_aggregates` and any ``extra_aggs`` for each customer.

    Rows with a null customer ID or start time are dropped. Rows with a null amount still count
    towards recency. Supports batch and streaming DataFrames.
    """
    require_columns(transactions, LABEL_INPUTS)
    valid_df = transactions.filter("customer_id is not null and start_time is not null")
    return valid_df.groupBy("customer_id").agg(*activity_aggregates(), *extra_aggs)


def risk_labels(
    transactions: DataFrame, rule: RiskRule, *extra_aggs: Column
) -> DataFrame:
    """Return :func:`aggregate_customer_activity` with each customer's recency and proxy label."""
    return rule.apply(aggregate_customer_activity(transactions, *extra_aggs))


def default_rate_labels(
    transactions: DataFrame, as_of: datetime, threshold: float = DEFAULT_RATE_THRESHOLD
) -> DataFrame:
    """Compute RFM metrics and label customers with a default rate above ``threshold`` high-risk."""
    require_columns(transactions, [*LABEL_INPUTS, "transaction_id", "default_flag"])
    return (
        transactions.filter("customer_id is not null")
        .groupBy("customer_id")
        .agg(
            elapsed_days(F.max("start_time"), timestamp_lit(as_of)).alias("recency"),
            count("transaction_id").alias("frequency"),
            sum_or_zero("amount").alias("monetary_sum"),
            avg("amount").alias("monetary_mean"),
            avg("default_flag").alias("default_rate"),
        )
        .withColumn(LABEL, when(col("default_rate") > threshold, 1).otherwise(0))
    )


def class_distribution(labelled_df: DataFrame) -> DataFrame:
    """Return the count and share of customers per label, ranked by descending class size."""
    class_size = col("customer_count")
    # Unpartitioned windows are safe here because there is only one row per class.
    return (
        labelled_df.groupBy(LABEL)
        .agg(count("*").alias("customer_count"))
        .withColumn("share", class_size / F.sum(class_size).over(Window.partitionBy()))
        .withColumn(
            "size_rank", row_number().over(Window.orderBy(class_size.desc(), LABEL))
        )
    )


def threshold_sweep(
    rfm_df: DataFrame,
    recency_limits: Sequence[int],
    frequency_limits: Sequence[int],
    monetary_limits: Sequence[float],
) -> DataFrame:
    """Count the high-risk customers for each combination of limits in a single pass."""
    customer_count = count("*")

    def build_row(recency: int, frequency: int, monetary: float) -> dict:
        limits = dict(
            recency_limit=recency, frequency_limit=frequency, monetary_limit=monetary
        )
        high_risk_count = sum_or_zero(RiskRule(**limits).label())
        share = try_divide(high_risk_count, customer_count)
        return {**limits, "high_risk_count": high_risk_count, "high_risk_share": share}

    grid = product(recency_limits, frequency_limits, monetary_limits)
    return aggregate_to_rows(rfm_df, (build_row(*limits) for limits in grid))


def build_label_history(
    transactions: DataFrame, rule: RiskRule, dates: Sequence[datetime]
) -> DataFrame:
    """Compute RFM metrics and labels as of each date, using only strictly earlier transactions.

    Transactions are first aggregated to one row per customer and period between dates. Running
    totals give a snapshot after each active period, which is forward-filled until the next one.
    """
    require_columns(transactions, LABEL_INPUTS)
    cutoffs = [timestamp_lit(date) for date in sorted(set(dates))]
    start_time = col("start_time")
    period = coalesce(
        *(when(start_time < cutoff, n) for n, cutoff in enumerate(cutoffs))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    next_active_period = lead("period", default=len(cutoffs)).over(customer_window)
    snapshots = (
        transactions.filter(isnotnull("customer_id") & (start_time < cutoffs[-1]))
        .groupBy("customer_id", period.alias("period"))
        .agg(*activity_aggregates())
        .select(
            "customer_id",
            F.max("last_time").over(customer_window).alias("last_time"),
            F.sum("frequency").over(customer_window).alias("frequency"),
            F.sum("monetary").over(customer_window).alias("monetary"),
            sequence("period", next_active_period - 1).alias("periods"),
        )
    )
    return (
        snapshots.withColumn("period", explode("periods"))
        .withColumn("as_of", get(array(*cutoffs), "period"))
        .withColumn("recency", elapsed_days(col("last_time"), col("as_of")))
        .select(
            "as_of",
            "customer_id",
            "recency",
            "frequency",
            rule.monetary().alias("monetary"),
        )
        .withColumn(LABEL, rule.label())
    )


def validate_proxy(
    transactions: DataFrame, rule: RiskRule, threshold: float = DEFAULT_RATE_THRESHOLD
) -> DataFrame:
    """Compute the share of observed defaulters for each combination of triggered conditions."""
    require_columns(transactions, ["default_flag"])
    customers = risk_labels(
        transactions, rule, avg("default_flag").alias("default_rate")
    )
    triggers = rule.triggers()
    return (
        customers.withColumns(triggers)
        .groupBy(*triggers, LABEL)
        .agg(
            count("*").alias("customer_count"),
            count("default_rate").alias("known_count"),
            count_if(col("default_rate") > threshold).alias("defaulter_count"),
        )
        .withColumn("defaulter_share", try_divide("defaulter_count", "known_count"))
    )
