"""Tests for feed loading and incremental account refresh. The invalid rows are synthetic."""

from datetime import date

import pytest

from riskloom.errors import MissingColumnsError
from riskloom.operators.accounts import compute_account_rfm
from riskloom.operators.cleaning import normalize
from riskloom.operators.customers import build_customer_features
from riskloom.operators.labels import RiskRule
from riskloom.plans.label import label_feed
from riskloom.plans.load import load_feed
from riskloom.plans.refresh import AccountStore
from riskloom.queries.inputs import read_payments
from tests.support import (
    assert_rows_equal,
    collect_column,
    make_payment,
    create_payments_df,
    table,
    utc,
)


@pytest.fixture
def feed(spark):
    return table(
        spark,
        [
            (1, "c1", "2024-01-01T23:00:00Z", "100", "100", "b", "web"),
            (2, "c1", "2024-01-03T01:00:00+03:00", "-40", "40", "a", "web"),
            (3, "c2", "2024-03-31T12:00:00Z", "2000", "oops", None, None),
            (4, "c3", "2024-04-01T02:00:00Z", "abc", "5", "a", "app"),
            (5, None, "2024-02-01T00:00:00Z", "10", "10", "a", "app"),
            (6, "c4", "not-a-date", "10", "10", "a", "app"),
        ],
        """record_id bigint, customer_id string, start_time string, amount string,
           txn_value string, product_category string, channel_id string""",
    )


def test_load_keeps_valid_rows_and_reports_rejected_rows(feed, tmp_path, caplog):
    result = load_feed(feed, str(tmp_path))
    assert collect_column(result.preview, "record_id") == [1, 2, 3]
    assert result.dropped_rows == 3 and "dropped 3 rows" in caplog.text
    assert_rows_equal(
        result.rejected.select("record_id", "reject_reason", "raw_amount"),
        [(4, "bad_amount", "abc"), (5, "no_customer", "10"), (6, "bad_time", "10")],
    )
    assert_rows_equal(
        build_customer_features(result.transactions),
        [
            ("c1", 30.0, 60.0, 9800**0.5, 70.0, 140.0, 1800**0.5, "a", "web", 0),
            ("c2", 2000.0, 2000.0, None, None, 0.0, None, "missing", "missing", 0),
        ],
    )


def test_strict_load_fails_on_invalid_timestamp(feed, tmp_path):
    with pytest.raises(Exception, match="not-a-date"):
        load_feed(feed, str(tmp_path), strict=True)


def test_jobs_report_all_missing_columns(feed, tmp_path):
    with pytest.raises(MissingColumnsError, match="channel_id, txn_value"):
        load_feed(feed.drop("txn_value", "channel_id"), str(tmp_path))
    with pytest.raises(MissingColumnsError, match="amount, customer_id"):
        label_feed(feed.drop("customer_id", "amount"), RiskRule())


def test_label_feed_logs_raw_values_of_invalid_timestamps(feed, caplog):
    labels_df = label_feed(feed, RiskRule(utc("2024-04-01"), frequency_limit=2))
    assert_rows_equal(
        labels_df.select(
            "customer_id", "recency", "frequency", "monetary", "is_high_risk"
        ),
        [("c1", 89, 2, 60.0, 0), ("c2", 0, 1, 2000.0, 1), ("c3", -1, 0, 0.0, 1)],
    )
    assert "1 times could not be read, such as ['not-a-date']" in caplog.text


def test_normalize_accepts_numeric_ids_and_timestamp_ntz(spark):
    raw_df = spark.sql("select 7, 5, timestamp_ntz '2024-03-10 02:30:00'")
    normalized_df = normalize(raw_df.toDF("customer_id", "amount", "start_time"))
    assert [data_type for _, data_type in normalized_df.dtypes] == [
        "string",
        "double",
        "timestamp",
    ]
    assert_rows_equal(normalized_df, [("7", 5.0, utc("2024-03-10T02:30"))])


def test_merge_load_updates_inactive_account_recency_and_is_idempotent(spark, tmp_path):
    def create_batch_df(*rows):
        payments = [
            make_payment(None, time, 10.0, account_id=account_id, transaction_id="t")
            for account_id, time in rows
        ]
        return create_payments_df(spark, payments)

    store = AccountStore(spark, str(tmp_path))
    store.merge_load(
        date(2024, 1, 1),
        create_batch_df(("idle", "2024-01-10"), ("late", "2024-01-20")),
    )
    february_df = create_batch_df(
        ("late", "2024-01-01"), ("new", "2024-02-01"), (None, "2024-02-09")
    )
    for _ in range(2):
        store.merge_load(date(2024, 2, 1), february_df)
    assert_rows_equal(
        store.accounts().drop("monetary_avg"),
        [("idle", 30, 1, 10.0, 1), ("late", 20, 2, 20.0, 2), ("new", 8, 1, 10.0, 1)],
    )


def test_catch_up_resumes_after_crash(
    spark, odd_dir, tmp_path, crash_before_publishing
):
    payments_df = read_payments(spark, odd_dir)
    store = AccountStore(spark, str(tmp_path))
    with crash_before_publishing(after_editions=1):
        store.catch_up(payments_df)
    assert store.merged_months() == [date(2024, 11, 1)]
    store.catch_up(payments_df, open_month=date(2025, 1, 15))
    assert store.merged_months() == [date(2024, 11, 1), date(2024, 12, 1)]
    for _ in range(2):
        store.catch_up(payments_df)
    assert_rows_equal(
        store.accounts().drop("load_count"), compute_account_rfm(payments_df)
    )


def test_catch_up_backfills_missing_months_after_out_of_order_merge(
    spark, odd_dir, tmp_path
):
    payments_df = read_payments(spark, odd_dir)
    store = AccountStore(spark, str(tmp_path))
    december_filter = (
        "loaded_at >= '2024-12-01T00:00:00Z' and loaded_at < '2025-01-01T00:00:00Z'"
    )
    store.merge_load(date(2024, 12, 1), payments_df.filter(december_filter))
    store.catch_up(payments_df)
    assert_rows_equal(
        store.accounts().drop("load_count"), compute_account_rfm(payments_df)
    )
