"""Tests for profiling statistics and the error bounds of their approximations."""

import numpy as np
import pytest

from riskloom.operators import distributions, outliers, profiling
from riskloom.operators.quantiles import QUARTILES, approx_quantiles
from riskloom.queries import accounts, profile
from riskloom.queries.inputs import read_payments
from tests.support import assert_rows_equal, collect_column, collect_rows, table


def create_numeric_df(spark, *values):
    return table(spark, [(value,) for value in values], "x double")


def collect_non_null_values(df, column) -> np.ndarray:
    return np.array(
        [value for value in collect_column(df, column) if value is not None]
    )


def assert_rank_is_close(
    values: np.ndarray, estimate: float, probability: float
) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_iqr_bounds_ignore_nulls_but_outlier_rate_counts_all_rows(spark):
    df = create_numeric_df(spark, 1, 2, 3, 10, None)
    quartiles = outliers.exact_quartiles(df, ["x"])
    expected_summary = ("x", 4, 1.75, 4.75, -2.75, 9.25, 1, 5, 0.2)
    assert_rows_equal(outliers.outlier_summary(df, quartiles), [expected_summary])
    assert_rows_equal(
        outliers.box_stats(df, "x", quartiles["x"]), [(1.75, 2.5, 4.75, 1, 4.75, 0, 1)]
    )


def test_histogram_keeps_empty_bins_and_expands_range_of_constant_column(spark):
    df = table(spark, [(1, 7), (2, 7), (4, 7), (13, None)], "x int, same int")
    bins_df = distributions.histogram(df, ["x", "same"], 4).select(
        "lower_edge", "row_count"
    )
    constant_bins = [(6.5, 0), (6.75, 0), (7.0, 3), (7.25, 0)]
    assert_rows_equal(
        bins_df, [(1.0, 2), (4.0, 1), (7.0, 0), (10.0, 1), *constant_bins]
    )


def test_density_integrates_to_one(spark):
    df = create_numeric_df(spark, *np.random.default_rng(0).normal(size=2000), -8, 8)
    _, grid, density, _ = zip(
        *sorted(collect_rows(distributions.density_curve(df, "x", 50)))
    )
    assert np.trapezoid(density, grid) == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("values", [(), (None, None)], ids=["no rows", "only nulls"])
def test_profiling_handles_empty_and_all_null_columns(spark, values):
    df = create_numeric_df(spark, *values)
    assert_rows_equal(profiling.describe_numeric(df), [("x", 0, *[None] * 7)])
    assert_rows_equal(profiling.distinct_counts(df), [("x", 0)])
    assert_rows_equal(profiling.approx_distinct_counts(df), [("x", 0, 0)])
    assert_rows_equal(profiling.correlation_matrix(df), [("x", "x", 0, None)])
    assert_rows_equal(distributions.histogram(df, ["x"], 5), [])
    assert_rows_equal(distributions.density_curve(df, "x", 5), [])
    quartiles = outliers.approx_quartiles(df, ["x"])["x"]
    assert_rows_equal(outliers.box_stats(df, "x", quartiles), [(*[None] * 5, 0, 0)])


def test_correlation_skips_id_columns_and_is_stable_with_large_offset(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "id as customer_id", "1e9 + id as rising", "-id as falling", "0.1D as constant"
    )
    matrix = {
        (a, b): r for a, b, _, r in collect_rows(profiling.correlation_matrix(df))
    }
    assert len(matrix) == 9
    assert matrix["rising", "falling"] == pytest.approx(-1)
    assert matrix["rising", "constant"] is matrix["constant", "constant"] is None


def test_approx_distinct_counts_are_within_five_percent(spark, odd_dir):
    exact_counts = dict(collect_rows(profile.distinct_counts(spark, odd_dir)))
    approx_rows = collect_rows(profile.approx_distinct_counts(spark, odd_dir))
    large_df = spark.range(200_000).selectExpr(
        "string(id) as every", "id % 50000 / 7 as repeated"
    )
    exact_counts |= {"every": 200_000, "repeated": 50_000}
    approx_rows += collect_rows(profiling.approx_distinct_counts(large_df))
    assert {column: estimate for column, _, estimate in approx_rows} == pytest.approx(
        exact_counts, rel=0.05
    )


def test_approx_quantiles_meet_rank_error_bound_on_skewed_data(spark):
    df = spark.range(200_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 9, exp(id / 9000)) as x"
    )
    values = collect_non_null_values(df, "x")
    quantiles_row = approx_quantiles(df, ["x"], QUARTILES).first()
    for probability, estimate in zip(QUARTILES, quantiles_row.estimates):
        assert_rank_is_close(values, estimate, probability)


def test_approx_quartiles_meet_rank_error_bound_on_edge_cases(spark, odd_dir):
    rows = collect_rows(profile.approx_quartiles(spark, odd_dir))
    assert len(rows) == 6
    for column, quartile, count, estimate in rows:
        values = collect_non_null_values(read_payments(spark, odd_dir), column)
        assert count == len(values)
        assert_rank_is_close(values, estimate, quartile / 4)


def test_outlier_counts_are_exact_given_approx_quartiles(spark, odd_dir):
    rfm_df = accounts.rfm_account_snapshot(spark, odd_dir)
    rows = collect_rows(accounts.approx_rfm_outliers(spark, odd_dir))
    assert len(rows) == 4
    for column, count, q1, q3, outlier_count in rows:
        values = collect_non_null_values(rfm_df, column)
        iqr_margin = 1.5 * (q3 - q1)
        assert_rank_is_close(values, q1, 0.25)
        assert_rank_is_close(values, q3, 0.75)
        is_outlier = (values < q1 - iqr_margin) | (values > q3 + iqr_margin)
        assert (count, outlier_count) == (len(values), is_outlier.sum())
