"""Tests that queries on the largest tables use efficient physical plans."""

import statistics

import pytest

from riskloom.operators.customers import build_customer_features
from riskloom.queries import features, feeds, profile, training
from tests.support import (
    assert_rows_equal,
    data_dir,
    make_payment,
    create_payments_df,
    get_physical_plan,
)


def test_customer_features_use_single_filtered_scan_and_hash_aggregate(spark):
    plan = get_physical_plan(features.customer_features(spark, data_dir("sf0.001")))
    assert (
        plan.count("FileScan") == 1 and "PushedFilters: [IsNotNull(customer_id)" in plan
    )
    assert (
        "ObjectHashAggregate" not in plan
        and "HashAggregate" in plan.split("Exchange")[-1]
    )


def test_stddev_from_partial_aggregates_is_numerically_stable(spark):
    amounts = [1e9 + n % 7 / 4 for n in range(60)]
    rows = [
        make_payment(amount=amount, txn_value=1e9, product_category=f"kind {n * n % 5}")
        for n, amount in enumerate(amounts)
    ]
    features_df = build_customer_features(create_payments_df(spark, rows))
    assert features_df.first().amount_std == pytest.approx(
        statistics.stdev(amounts), rel=1e-6
    )
    assert_rows_equal(
        features_df["value_std", "product_category", "channel_id"],
        [(0.0, "kind 1", "missing")],
    )


def test_outlier_filters_are_pushed_down(spark):
    plan = get_physical_plan(profile.iqr_outlier_rows(spark, data_dir("sf0.001")))
    assert "PushedFilters: [Or(LessThan(amount" in plan


@pytest.mark.parametrize("query", [feeds.preview_rows, feeds.bad_timestamp_report])
def test_top_n_queries_read_raw_feed_without_hash_partitioning(spark, query):
    plan = get_physical_plan(query(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan and "raw_payments" in plan
    assert "hashpartitioning" not in plan


def test_training_checks_prune_categorical_columns(spark):
    assert "channel_id" not in get_physical_plan(
        training.training_checks(spark, data_dir("sf0.001"))
    )
