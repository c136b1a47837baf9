"""Incrementally refresh the account RFM table, one load of transactions at a time."""

import logging
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from riskloom.functions.times import timestamp_lit, utc_date
from riskloom.operators.accounts import (
    compute_account_measures,
    compute_account_totals,
    merge_totals_aggregates,
)
from riskloom.operators.cleaning import require_columns
from riskloom.storage.editions import VersionedFolder
from riskloom.storage.files import Location
from riskloom.storage.scratch import stage

logger = logging.getLogger(__name__)

_TOTALS_SCHEMA = """
    account_id string, last_time timestamp, frequency bigint, amount_count bigint,
    monetary_total double, load_count bigint
"""


class AccountStore:
    """Stored account totals, updated with one load per UTC calendar month of ``loaded_at``.

    Recency is computed on read, so inactive accounts need no update. Every merge writes a
    version that lists the months it includes, so totals and progress are committed atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = VersionedFolder(spark, path)

    def merged_months(self) -> list[date]:
        """Return the first day of each month already merged into the totals."""
        versions = self._folder.editions()
        months_text = (
            self._month_list(versions[-1].path).read_text() if versions else ""
        )
        return [date.fromisoformat(line) for line in months_text.splitlines()]

    def accounts(self) -> DataFrame:
        """Return each account's current measures and the number of loads it appeared in."""
        return compute_account_measures(self._totals(), "load_count")

    def merge_load(self, month: date, transactions: DataFrame) -> None:
        """Merge one month's load into the stored totals, unless it is already merged."""
        self._merge(month.replace(day=1), compute_account_totals(transactions))

    def catch_up(self, payments: DataFrame, open_month: date | None = None) -> None:
        """Merge all pending loads in chronological order.

        ``open_month`` and later months are deferred to a later run, because they are still being
        loaded. Transactions are scanned once, regardless of the number of pending loads.
        """
        require_columns(payments, ["loaded_at"])
        loaded_at = col("loaded_at")
        for start, end in _contiguous_month_ranges(self.merged_months()):
            payments = payments.filter((loaded_at < start) | (loaded_at >= end))
        if open_month:
            payments = payments.filter(loaded_at < _month_start(open_month))
        payments_with_month = payments.withColumn(
            "month", trunc(utc_date(loaded_at), "month")
        )
        pending_totals = stage(
            compute_account_totals(payments_with_month, "month"), "month"
        )
        for (month,) in sorted(pending_totals.select("month").distinct().collect()):
            self._merge(
                month,
                pending_totals.filter(col("month") == month.isoformat()).drop("month"),
            )

    def _merge(self, month: date, load_totals: DataFrame) -> None:
        months = self.merged_months()
        if month in months:
            logger.info("the load of %s is already merged", month)
            return
        merged_totals = (
            self._totals()
            .unionByName(load_totals.withColumn("load_count", lit(1)))
            .groupBy("account_id")
            .agg(*merge_totals_aggregates(), F.sum("load_count").alias("load_count"))
        )
        with self._folder.new_edition() as path:
            merged_totals.write.parquet(path)
            self._month_list(path).write_text("\n".join(map(str, [*months, month])))
        logger.info("merged the load of %s", month)

    def _month_list(self, version_path: str) -> Location:
        return Location(self._folder.spark, f"{version_path}/_months.txt")

    def _totals(self) -> DataFrame:
        return self._folder.read(self._folder.editions()[-1:], _TOTALS_SCHEMA)


def _contiguous_month_ranges(months: list[date]) -> Iterable[tuple[Column, Column]]:
    """Return the inclusive start and exclusive end of each contiguous range of months."""
    next_months = {(month + timedelta(days=31)).replace(day=1) for month in months}
    boundaries = [
        _month_start(month)
        for month in sorted(next_months.symmetric_difference(months))
    ]
    return zip(boundaries[::2], boundaries[1::2])


def _month_start(day: date) -> Column:
    return timestamp_lit(datetime(day.year, day.month, 1))
