"""Weight of evidence (WoE): a value's log-odds against the target event."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lit,
    log,
    md5,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.features.codebook import Codebook
from riskloom.features.stages import FittedStage, Stage
from riskloom.functions.numbers import double
from riskloom.functions.risk import weight_of_evidence
from riskloom.operators.cleaning import require_columns
from riskloom.operators.ranking import with_running_totals
from riskloom.operators.reshape import unpivot_columns


@dataclass
class WoeEncoderModel(FittedStage):
    """Adds ``<column>_woe``: 0 for a null or unseen value, and null for a skipped column."""

    encoded: list[str]
    skipped: list[str]
    weights: Codebook

    def table(self) -> DataFrame:
        """Return ``row_count``, ``event_rate`` and ``woe`` for each encoded feature value."""
        return self.weights.entries.filter(col("feature").isin(self.encoded))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded_df = self.weights.encode(
            dataset, "woe", dict.fromkeys(self.encoded, 0.0)
        )
        return encoded_df.withColumns(
            {f"{name}_woe": double(None) for name in self.skipped}
        )


@dataclass
class WoeEncoder(Stage):
    """Fits the WoE of each distinct value, using rows whose target is 0 or 1.

    Attributes:
        smoothing: added to both class counts; without it, single-class values have infinite WoE.
        min_values: columns with fewer distinct values are skipped as uninformative.
    """

    columns: Sequence[str]
    target: str | None = None
    smoothing: float = 0.0
    min_values: int = 2

    def _fit(self, dataset: DataFrame) -> WoeEncoderModel:
        counts = _count_events(dataset, self.columns, self.target, "string")
        metrics = _event_rate_and_woe(self.smoothing)
        weights = Codebook.of(
            counts.select("feature", "feature_value", "row_count", *metrics)
        )
        encoded = [
            c for c in self.columns if weights.value_counts.get(c, 0) >= self.min_values
        ]
        return WoeEncoderModel(
            encoded, [c for c in self.columns if c not in encoded], weights
        )


def information_value(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    fold_key: str,
    smoothing: float = 0.5,
) -> DataFrame:
    """Compute each column's information value (IV) and rank columns by an out-of-fold estimate.

    ``information_value`` sums (g - b) * ln(g / b) over the column's values, where g and b are a
    value's proportions of the smoothed non-events and events. This is biased towards
    high-cardinality columns, whose weights overfit, so ranking uses ``out_of_fold_value`` instead.
    Rows are split into two folds by a hash of ``fold_key``, and each fold's weights are evaluated
    on the other using the Donsker-Varadhan bound, which equals the IV for the true weights and
    falls to 0 for uninformative ones.
    """
    digest = md5(coalesce(col(fold_key).cast("string"), lit("")))
    folds_df = require_columns(df, [fold_key]).withColumn(
        "half", (digest < "8").cast("int")
    )
    counts = _group_by_feature_value(folds_df, columns, target, "string", "half").agg(
        *(
            count_if((col(target) == label) & (col("half") == fold)).alias(
                f"{name}_{fold}"
            )
            for label, name in enumerate(("good", "bad"))
            for fold in (0, 1)
        )
    )
    fold0, fold1 = ((col(f"good_{fold}"), col(f"bad_{fold}")) for fold in (0, 1))
    good = fold0[0] + fold1[0] + smoothing
    bad = fold0[1] + fold1[1] + smoothing

    def weighted_mean(value: Column, weight: Column) -> Column:
        return try_divide(F.sum(value * weight), F.sum(weight))

    def compute_iv(odds: Column, good: Column, bad: Column) -> Column:
        return weighted_mean(log(odds), good) - weighted_mean(log(odds), bad)

    def dv_bound(
        train_counts: tuple[Column, Column], good: Column, bad: Column
    ) -> Column:
        odds = (train_counts[0] + smoothing) / (train_counts[1] + smoothing)
        return compute_iv(odds, good, bad) - log(
            weighted_mean(odds, bad) * weighted_mean(1 / odds, good)
        )

    out_of_fold_iv = greatest(
        (dv_bound(fold0, *fold1) + dv_bound(fold1, *fold0)) / 2, lit(0.0)
    )
    # This unpartitioned window only processes one row per feature.
    rank = row_number().over(
        Window.orderBy(desc(F.round("out_of_fold_value", 12)), "feature")
    )
    return (
        counts.groupBy("feature")
        .agg(
            count("*").alias("distinct_values"),
            compute_iv(good / bad, good, bad).alias("information_value"),
            out_of_fold_iv.alias("out_of_fold_value"),
        )
        .withColumn("feature_rank", rank)
    )


def fit_monotonic_bins(
    df: DataFrame, columns: Sequence[str], target: str, max_bins: int = 20
) -> DataFrame:
    """Find each column's finest quantile binning with a monotonic event rate.

    With k bins, the cut points are the sorted values at positions ``i * (n - 1) // k``, and a value
    equal to a cut point goes in the lower bin. Bin assignment therefore depends only on rank, and
    all k from 1 to ``max_bins`` are evaluated in one aggregation over the distinct values.
    """
    counts = _count_events(df, columns, target, "double")
    ranked_df = with_running_totals(
        counts, ["feature"], ["feature_value"], ["row_count"]
    )
    bin_index = expr(
        "if(row_count_before = 0, 0, (row_count_before * k - 1) div (row_count_total - 1))"
    )
    bins = (
        ranked_df.withColumn("k", explode(sequence(lit(1), lit(max_bins))))
        .groupBy("feature", "k", bin_index.alias("cuts_below"))
        .agg(
            F.min("feature_value").alias("min_value"),
            F.max("feature_value").alias("max_value"),
            F.sum("row_count").alias("row_count"),
            F.sum("events").alias("events"),
        )
        .select("*", *_event_rate_and_woe())
    )

    # From here on, each feature has at most max_bins * (max_bins + 1) / 2 rows.
    feature_window = Window.partitionBy("feature")
    k_window = Window.partitionBy("feature", "k")
    bin_window = k_window.orderBy("cuts_below")
    is_non_monotonic = (F.min("step").over(k_window) < 0) & (
        F.max("step").over(k_window) > 0
    )
    return (
        bins.repartition("feature")
        .withColumn("bin_no", row_number().over(bin_window) - 1)
        .withColumn(
            "step", zeroifnull(col("event_rate") - lag("event_rate").over(bin_window))
        )
        .withColumn("monotonic_k", when(~is_non_monotonic, col("k")))
        .withColumn("chosen_k", F.max("monotonic_k").over(feature_window))
        .filter("k = chosen_k")
        .select(
            *("feature", "bin_no", "chosen_k", "min_value", "max_value"),
            *("row_count", "event_rate", "woe"),
        )
    )


def _count_events(
    df: DataFrame, columns: Sequence[str], target: str | None, value_type: str
) -> DataFrame:
    return _group_by_feature_value(df, columns, target, value_type).agg(
        count("*").alias("row_count"), count_if(col(target) == 1).alias("events")
    )


def _group_by_feature_value(
    df: DataFrame,
    columns: Sequence[str],
    target: str | None,
    value_type: str,
    *extra_cols: str,
) -> GroupedData:
    if not target:
        raise ValueError("weight of evidence needs a target column")
    labelled_df = require_columns(df, [*columns, target]).filter(col(target).isin(0, 1))
    typed_df = labelled_df.select(
        target, *extra_cols, *(col(c).cast(value_type) for c in columns)
    )
    return unpivot_columns(typed_df, columns, keep=[target, *extra_cols]).groupBy(
        col("column_name").alias("feature"), col("value").alias("feature_value")
    )


def _event_rate_and_woe(smoothing: float = 0.0) -> list[Column]:
    event_count = col("events")
    row_count = col("row_count")
    return [
        (event_count / row_count).alias("event_rate"),
        weight_of_evidence(event_count, row_count, smoothing).alias("woe"),
    ]
