"""Tests for train/test splits, cross-validation folds and class weights."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.operators.splits import ClassCounts, SplitPlan, split_customers
from riskloom.queries import training
from tests.support import assert_rows_equal, collect_rows


def create_labelled_df(spark, negatives: int, positives: int):
    columns = ["string(id) as customer_id", f"int(id < {positives}) as is_high_risk"]
    return spark.range(negatives + positives).selectExpr(*columns)


def assert_even_folds(rows: list[tuple[int, int | None]]) -> None:
    for labels in ({0}, {1}, {0, 1}):
        fold_sizes = [
            sum(label in labels and fold == n for label, fold in rows) for n in range(5)
        ]
        assert max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize(
    "counts, held_out",
    [
        ((0, 0), (0, 0)),
        ((1, 0), (1, 0)),
        ((1, 1), (0, 1)),
        ((10, 5), (2, 1)),
        ((13, 13), (3, 3)),
    ],
)
def test_holdout_size_rounds_up_and_class_allocation_rounds_half_up(counts, held_out):
    assert SplitPlan().test_counts(ClassCounts(*counts)) == held_out


@given(st.integers(0, 300), st.integers(0, 300))
@settings(database=None)
def test_planned_folds_are_balanced_for_any_class_counts(negatives, positives):
    counts = ClassCounts(negatives, positives)
    folds = {label: [None] * size for label, size in enumerate(counts)}
    for label, fold, position in SplitPlan().fold_starts(counts):
        folds[label][position:] = [fold] * (counts[label] - position)
    assert_even_folds([(label, fold) for label in folds for fold in folds[label]])


def test_class_weights():
    counts = ClassCounts(3, 2)
    assert [counts.balanced_weight(label) for label in (0, 1)] == pytest.approx(
        [5 / 6, 1.25]
    )
    assert [counts.boosting_weight(label) for label in (0, 1)] == [1, 1.5]


@pytest.mark.parametrize("counts", [(0, 0), (4, 0), (9, 9), (83, 4)], ids=str)
def test_split_has_exact_sizes_and_balanced_folds(spark, counts):
    rows = collect_rows(split_customers(create_labelled_df(spark, *counts)))
    assert len({customer_id for customer_id, *_ in rows}) == len(rows) == sum(counts)
    assert all((split == "test") == (fold is None) for *_, split, fold in rows)
    test_counts = Counter(label for _, label, split, _ in rows if split == "test")
    assert (test_counts[0], test_counts[1]) == SplitPlan().test_counts(
        ClassCounts(*counts)
    )
    assert_even_folds([(label, fold) for _, label, _, fold in rows])


def test_split_depends_on_seed_but_not_on_partitioning(spark, request):
    customers_df = create_labelled_df(spark, 70, 30)
    baseline_rows = collect_rows(split_customers(customers_df))
    assert set(collect_rows(split_customers(customers_df, SplitPlan(seed=1)))) != set(
        baseline_rows
    )
    request.getfixturevalue("as_if_large")
    assert_rows_equal(split_customers(customers_df.repartition(7)), baseline_rows)


def test_split_does_not_follow_id_order(spark):
    test_df = split_customers(create_labelled_df(spark, 5000, 0)).filter(
        "split = 'test'"
    )
    decile_counts = Counter(
        int(customer_id) // 500 for customer_id, *_ in collect_rows(test_df)
    )
    assert all(65 < decile_counts[decile] < 135 for decile in range(10))


def test_stratified_split_and_folds_are_consistent_on_edge_cases(spark, odd_dir):
    folds = collect_rows(training.stratified_folds(spark, odd_dir))
    assert_even_folds([(label, fold) for _, label, fold in folds])
    expected = [
        (*customer, "test" if fold is None else "train") for *customer, fold in folds
    ]
    assert_rows_equal(training.stratified_split(spark, odd_dir), expected)
