"""Queries for loading the raw text feed and reporting data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.accounts import compute_account_rfm
from riskloom.operators.cleaning import (
    build_invalid_time_report,
    log_dropped_rows,
    validate_feed,
)
from riskloom.plans.load import get_preview_rows, load_feed
from riskloom.queries import sql_fragments as sql
from riskloom.queries.inputs import read_payments
from riskloom.schema import TRAINING_INPUTS
from riskloom.sources.csv_files import read_accounts, write_accounts
from riskloom.sources.tables import read_table
from riskloom.storage.scratch import materialize, scratch_path


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed feed rows joined to account RFM measures from the transaction log."""
    accounts_csv = scratch_path(spark, "accounts")
    write_accounts(compute_account_rfm(read_payments(spark, data_dir)), accounts_csv)
    accounts = read_accounts(spark, accounts_csv)
    return load_feed(
        _read_feed(spark, data_dir), scratch_path(spark, "feed"), accounts
    ).transactions


LOADED_FEED_SQL = f"""
WITH {sql.FEED_CTE}, {sql.ACCOUNTS_CTES}
SELECT record_id, customer_id, start_time, amount, txn_value, product_category, channel_id,
       recency, frequency, monetary_total, monetary_avg
FROM screened LEFT JOIN accounts ON accounts.account_id = customer_id
WHERE reject_reason IS NULL
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five valid feed rows for manual inspection before training."""
    feed = _read_feed(spark, data_dir)
    return get_preview_rows(
        validate_feed(feed).filter("reject_reason is null").select(*feed.columns)
    )


FIRST_ROWS_SQL = f"""
WITH {sql.FEED_CTE}
SELECT record_id, customer_id, start_time, amount, txn_value, product_category, channel_id
FROM screened WHERE reject_reason IS NULL ORDER BY record_id LIMIT 5
"""


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows rejected during loading, with the rejection reason and raw text."""
    rejected = materialize(
        validate_feed(_read_feed(spark, data_dir))
        .filter("reject_reason is not null")
        .select(
            "record_id", "reject_reason", "customer_id", "raw_start_time", "raw_amount"
        )
    )
    log_dropped_rows(rejected.count())
    return rejected


REJECTED_ROWS_SQL = f"""
WITH {sql.FEED_CTE}
SELECT record_id, reject_reason, customer_id, raw_start_time, raw_amount
FROM screened WHERE reject_reason IS NOT NULL
"""


def bad_timestamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's unparseable timestamps and return the first five as examples."""
    return build_invalid_time_report(read_table(spark, data_dir, "raw_payments"))


BAD_TIMES_SQL = f"""
WITH {sql.FEED_CTE}
SELECT row_number() OVER (ORDER BY record_id)::INT AS example_no, record_id, raw_start_time,
       count(*) OVER () AS failed_rows, (SELECT count(*) FROM feed) AS total_rows
FROM feed WHERE start_time IS NULL ORDER BY record_id LIMIT 5
"""


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "raw_payments")
    return feed.select(
        *(name for name in ("record_id", *TRAINING_INPUTS) if name in feed.columns)
    )
