"""Tests for rule-based and segment-based risk labels."""

import numpy as np
import pytest

from riskloom.models.segments import assign_segments, profile_segments
from riskloom.operators.labels import (
    RiskRule,
    default_rate_labels,
    build_label_history,
    risk_labels,
)
from riskloom.plans.label import label_by_segment
from riskloom.queries import features, labels
from riskloom.queries.inputs import REPORTING_DATE, read_payments
from riskloom.schema import CUSTOMER_MEASURES
from tests.support import (
    assert_rows_equal,
    collect_column,
    make_payment,
    create_payments_df,
    collect_rows,
    table,
    utc,
)

MEASURES_SCHEMA = "recency int, frequency int, monetary double"


def test_risk_rule_thresholds_are_exclusive(spark):
    rows = [
        (90, 5, 1000.0, 0),
        (91, 5, 1000.0, 1),
        (90, 4, 1000.0, 1),
        (90, 5, 1000.01, 1),
        (0, 5, -5000.0, 0),
    ]
    rfm_df = table(spark, rows, MEASURES_SCHEMA)
    assert_rows_equal(rfm_df.withColumn("label", RiskRule().label()), rows)


def test_floating_point_error_does_not_trigger_monetary_threshold(spark):
    payments_df = create_payments_df(
        spark,
        [make_payment(amount=0.8)] * 1250 + [make_payment("c2", amount=0.1)] * 10_000,
    )
    labels_df = risk_labels(payments_df.coalesce(1), RiskRule(REPORTING_DATE))
    raw_sums_df = payments_df.coalesce(1).groupBy("customer_id").sum("amount")
    assert max(collect_column(raw_sums_df, "sum(amount)")) > 1000
    assert collect_column(labels_df, "monetary") == [1000, 1000]
    assert collect_column(labels_df, "is_high_risk") == [0, 0]


def test_default_rate_threshold_is_exclusive_and_configurable(spark):
    payments_df = create_payments_df(
        spark, [make_payment(default_flag=flag) for flag in (0, 1, None)]
    )
    for threshold, expected in ((0.5, 0), (0.4, 1)):
        labels_df = default_rate_labels(payments_df, REPORTING_DATE, threshold)
        assert collect_column(labels_df, "is_high_risk") == [expected]


def test_label_history_keeps_inactive_customers_and_is_point_in_time_correct(spark):
    payments_df = create_payments_df(
        spark,
        [make_payment("c", "2024-02-01", 1.0), make_payment("c", "2024-04-30", 2.0)],
    )
    snapshot_dates = [utc(f"2024-0{month}-01") for month in (5, 2, 3, 4)]
    history_df = build_label_history(
        payments_df, RiskRule(recency_limit=30, frequency_limit=1), snapshot_dates
    )
    assert_rows_equal(
        history_df.drop("customer_id"),
        [
            (utc("2024-03-01"), 29, 1, 1.0, 0),
            (utc("2024-04-01"), 60, 1, 1.0, 1),
            (utc("2024-05-01"), 1, 2, 3.0, 0),
        ],
    )


def test_kmeans_converges_deterministically_and_labels_least_engaged_segment(
    spark, odd_dir, tmp_path
):
    customers_df = labels.cluster_proxy_target(spark, odd_dir)
    rows = np.array(
        collect_rows(customers_df.select(*CUSTOMER_MEASURES, "segment", "is_high_risk"))
    )
    rfm = rows[:, :3]
    segment = rows[:, 3]
    label = rows[:, 4]
    scaled_rfm = (rfm - rfm.mean(axis=0)) / rfm.std(axis=0)
    centroids = np.array([scaled_rfm[segment == n].mean(axis=0) for n in range(3)])
    assert (
        np.linalg.norm(scaled_rfm[:, None] - centroids, axis=2).argmin(axis=1)
        == segment
    ).all()
    least_engaged = (centroids @ [1, -1, -1]).argmax()
    assert (label == (segment == least_engaged)).all()

    rfm_by_segment = [rfm[segment == n] for n in range(3)]
    assert_rows_equal(
        labels.rfm_kmeans_segments(spark, odd_dir),
        [
            (
                n,
                len(rows),
                len(segment_rfm),
                *segment_rfm.mean(axis=0).tolist(),
                bool(n == least_engaged),
            )
            for n, segment_rfm in enumerate(rfm_by_segment)
        ],
    )

    repartitioned_df = read_payments(spark, odd_dir).repartition(5)
    output_df = label_by_segment(repartitioned_df, str(tmp_path), REPORTING_DATE)
    features_df = features.customer_features(spark, odd_dir)
    assert_rows_equal(output_df.select(*customers_df.columns), customers_df)
    assert_rows_equal(output_df.select(*features_df.columns), features_df)


@pytest.mark.parametrize("sizes", [[], [1], [5], [1, 9], [1, 1, 200]], ids=str)
def test_up_to_three_distinct_points_get_separate_segments(spark, sizes):
    rows = [
        (f"c{p}-{n}", p, 1, 0.1) for p, size in enumerate(sizes) for n in range(size)
    ]
    segmented_df = assign_segments(
        table(spark, rows, f"customer_id string, {MEASURES_SCHEMA}")
    )
    assert (
        sorted(collect_column(profile_segments(segmented_df), "customer_count"))
        == sizes
    )
