"""Exact-size stratified test sets and cross-validation folds, and class weights."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when, xxhash64

from riskloom.operators.ranking import with_position
from riskloom.operators.reshape import create_literal_df
from riskloom.schema import LABEL


class ClassCounts(NamedTuple):
    """The number of customers of each class, indexed by label."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, labelled_df: DataFrame) -> "ClassCounts":
        return cls(*labelled_df.agg(*class_count_aggregates()).first())

    @property
    def total(self) -> int:
        return self.negatives + self.positives

    def balanced_weight(self, label: int) -> float:
        """Return the sample weight that gives each class half of the total weight."""
        return self.total / (2 * self[label])

    def boosting_weight(self, label: int) -> float:
        """Return the negative-to-positive ratio for the positive class, and 1.0 otherwise."""
        return self.negatives / self.positives if label else 1.0


@dataclass(frozen=True)
class SplitPlan:
    """Configuration for splitting customers into a test set and cross-validation folds."""

    test_share: float = 0.2
    folds: int = 5
    seed: int = 42

    def __post_init__(self):
        if not 0 <= self.test_share < 1 or self.folds < 2:
            raise ValueError(
                "need a test share from 0 to below 1, and at least two folds"
            )

    def test_counts(self, counts: ClassCounts) -> ClassCounts:
        """Return the class counts of the stratified test set, rounding its total size up."""
        test_size = math.ceil(counts.total * Fraction(str(self.test_share)))
        positives = (2 * test_size * counts.positives + counts.total) // (
            2 * counts.total or 1
        )
        return ClassCounts(test_size - positives, positives)

    def train_counts(self, counts: ClassCounts) -> ClassCounts:
        """Return the class counts remaining after the test set is held out."""
        test = self.test_counts(counts)
        return ClassCounts(
            counts.negatives - test.negatives, counts.positives - test.positives
        )

    def fold_starts(self, counts: ClassCounts) -> Iterator[tuple[int, int, int]]:
        """Yield (label, fold, start position) within each class, where test rows come first."""
        test = self.test_counts(counts)
        train = self.train_counts(counts)
        # Assign remainder positives to the folds after those with a remainder negative, so
        # total fold sizes also stay balanced.
        for label, remainder_offset in enumerate((0, train.negatives)):
            position = test[label]
            base_size, remainder = divmod(train[label], self.folds)
            for fold in range(self.folds):
                if fold_size := base_size + (
                    (fold - remainder_offset) % self.folds < remainder
                ):
                    yield label, fold, position
                    position += fold_size


def split_customers(
    labelled_df: DataFrame, plan: SplitPlan = SplitPlan(), key: str = "customer_id"
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and, for training customers, their ``fold``.

    Each class is ordered by a seeded hash of the unique ``key``, so the result does not depend
    on row order or partitioning. Only keys near the start of a fold are ranked, to find the fold
    boundaries. Rows are then compared with those boundaries and are never shuffled.
    ``labelled_df`` is read several times, so it should be stored or materialized.
    """
    key_hash = xxhash64(lit(plan.seed), key)
    fold_starts = list(plan.fold_starts(ClassCounts.of(labelled_df)))
    starts_df = create_literal_df(
        labelled_df.sparkSession, fold_starts, f"{LABEL} int, fold int, position bigint"
    )
    keys_df = labelled_df.select(LABEL, key_hash.alias("draw"), key)
    ranked_df = with_position(
        keys_df, [LABEL], ["draw", key], only=[pos for *_, pos in fold_starts]
    )
    fold = lit(None).cast("int")
    for boundary in sorted(
        ranked_df.join(starts_df, [LABEL, "position"]).collect(), key=attrgetter("fold")
    ):
        at_or_after = (key_hash > boundary.draw) | (
            (key_hash == boundary.draw) & (col(key) >= boundary[key])
        )
        fold = when(
            (col(LABEL) == boundary[LABEL]) & at_or_after, boundary.fold
        ).otherwise(fold)
    split = when(fold.isNull(), "test").otherwise("train")
    return labelled_df.withColumns({"split": split, "fold": fold})


def class_weights(labelled_df: DataFrame, plan: SplitPlan = SplitPlan()) -> DataFrame:
    """Return the row count and sample weights of each class present in the training set."""
    train_counts = plan.train_counts(ClassCounts.of(labelled_df))
    return create_literal_df(
        labelled_df.sparkSession,
        [
            (
                label,
                count,
                train_counts.balanced_weight(label),
                train_counts.boosting_weight(label),
            )
            for label, count in enumerate(train_counts)
            if count
        ],
        f"{LABEL} int, train_count bigint, balanced_weight double, boosting_weight double",
    )


def class_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count negative and positive rows."""
    return [count_if(col(LABEL) == label) for label in (0, 1)]


def value_by_class(for_negatives: float, for_positives: float) -> Column:
    """Return a column that selects one of two constants based on the row's label."""
    return when(col(LABEL) == 1, for_positives).otherwise(for_negatives)
