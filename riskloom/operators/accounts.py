"""Recency, frequency and monetary value (RFM) of accounts, as of the latest transaction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from riskloom.functions.numbers import sum_or_zero
from riskloom.functions.times import elapsed_days
from riskloom.operators.cleaning import require_columns
from riskloom.operators.joins import lookup_join
from riskloom.schema import ACCOUNT_MEASURES
from riskloom.storage.scratch import materialize


def compute_account_totals(
    transactions: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """Aggregate the per-account totals used to derive RFM measures. Partial totals can be merged.

    Transactions with a null account form an extra group, as they may contain the latest timestamp.
    """
    require_columns(
        transactions, ["account_id", "transaction_id", "start_time", "amount"]
    )
    return transactions.groupBy(*extra_group_cols, "account_id").agg(
        F.max("start_time").alias("last_time"),
        count("transaction_id").alias("frequency"),
        count("amount").alias("amount_count"),
        sum_or_zero("amount").alias("monetary_total"),
    )


def merge_totals_aggregates() -> list[Column]:
    """Return aggregate expressions that merge partial :func:`compute_account_totals` results."""
    sums = [
        F.sum(name).alias(name)
        for name in ("frequency", "amount_count", "monetary_total")
    ]
    return [F.max("last_time").alias("last_time"), *sums]


def compute_account_measures(totals: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Derive RFM measures from stored or materialized :func:`compute_account_totals` output."""
    latest_time = totals.agg(F.max("last_time")).scalar()
    return totals.filter("account_id is not null").select(
        "account_id",
        elapsed_days(col("last_time"), latest_time).alias("recency"),
        "frequency",
        "monetary_total",
        try_divide("monetary_total", "amount_count").alias("monetary_avg"),
        *passthrough_cols,
    )


def compute_account_rfm(transactions: DataFrame) -> DataFrame:
    """Compute RFM measures per account, materializing the totals so the input is scanned once."""
    return compute_account_measures(materialize(compute_account_totals(transactions)))


def join_account_rfm(
    transactions: DataFrame, accounts: DataFrame, key: str = "account_id"
) -> DataFrame:
    """Left join account RFM measures to transactions on ``key``. Unmatched rows get nulls."""
    measures = accounts.select(col("account_id").alias(key), *ACCOUNT_MEASURES)
    return lookup_join(transactions, measures, key).select(
        *transactions.columns, *ACCOUNT_MEASURES
    )
