"""Univariate feature selection for binary classification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    lit,
    try_divide,
    var_pop,
    when,
)

from riskloom.features.categorical import indicator_name
from riskloom.functions.numbers import has_variation
from riskloom.operators.reshape import aggregate_to_rows, unpivot_columns
from riskloom.operators.splits import ClassCounts
from riskloom.schema import LABEL


def anova_scores(
    imputed_df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Compute the one-way ANOVA ``f_score`` of each numeric feature and one-hot indicator.

    Indicators are never materialised: their per-class means and variances are derived from category
    counts. The score is null if a class is absent or the feature is constant within both classes.
    """
    counts = ClassCounts.of(imputed_df)

    def numeric_moments(name: str, label: int) -> tuple[Column, Column]:
        value = when(col(LABEL) == label, col(name))
        return avg(value), when(has_variation(value), var_pop(value)).otherwise(0.0)

    def indicator_moments(label: int) -> tuple[Column, Column]:
        proportion = try_divide(count_if(col(LABEL) == label), lit(counts[label]))
        return proportion, proportion * (1 - proportion)

    def f_score(
        neg_moments: tuple[Column, Column], pos_moments: tuple[Column, Column]
    ) -> Column:
        (mean0, variance0), (mean1, variance1) = neg_moments, pos_moments
        ss_between = (mean1 - mean0) ** 2 * (
            counts.negatives * counts.positives / max(counts.total, 1)
        )
        ss_within = variance0 * counts.negatives + variance1 * counts.positives
        return try_divide(ss_between * (counts.total - 2), ss_within)

    numeric_scores = aggregate_to_rows(
        imputed_df,
        (
            {
                "feature": c,
                "f_score": f_score(numeric_moments(c, 0), numeric_moments(c, 1)),
            }
            for c in numeric_cols
        ),
    )
    indicator_scores = (
        unpivot_columns(imputed_df, categorical_cols, keep=[LABEL])
        .groupBy(indicator_name("column_name", "value").alias("feature"))
        .agg(f_score(indicator_moments(0), indicator_moments(1)).alias("f_score"))
    )
    return numeric_scores.unionByName(indicator_scores)


def select_top_features(scores: DataFrame, k: int | None = None) -> DataFrame:
    """Return the top ``k`` features by F-score (all by default), breaking ties by name."""
    return scores if k is None else scores.orderBy(desc("f_score"), "feature").limit(k)
